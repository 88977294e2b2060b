WITH worked AS (
    SELECT employee_name, customer_name, sum(hours) AS worked_hours,
           sum(hours) / sum(sum(hours)) OVER (PARTITION BY customer_name) AS fraction
    FROM accepted_entries WHERE isfinite(hours) AND hours > 0 GROUP BY employee_name, customer_name
)
SELECT employee_name, sum(worked_hours) AS total_hours, count(*) AS customer_count,
       first(customer_name ORDER BY round(worked_hours, 6) DESC, customer_name) AS main_customer,
       sum(coalesce(billed, 0) * fraction) AS attributed_amount
FROM worked
LEFT JOIN (SELECT customer_name, sum(amount) AS billed FROM finite_invoices GROUP BY ALL) USING (customer_name)
GROUP BY employee_name
