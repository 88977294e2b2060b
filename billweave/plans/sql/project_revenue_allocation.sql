WITH worked AS (
    SELECT customer_name, project_name, sum(hours) AS worked_hours,
           sum(hours) / sum(sum(hours)) OVER (PARTITION BY customer_name) AS fraction
    FROM cleaned_entries WHERE project_name IS NOT NULL AND isfinite(hours) AND hours > 0
    GROUP BY customer_name, project_name
)
SELECT customer_name, project_name, coalesce(worked_hours, 0) AS total_hours,
       coalesce(billed, 0) * coalesce(fraction, 1) AS allocated_billing,
       coalesce(spent, 0) * coalesce(fraction, 1) AS allocated_spending
FROM worked
FULL JOIN (SELECT customer_name, sum(amount) AS billed FROM finite_invoices GROUP BY ALL) USING (customer_name)
FULL JOIN (SELECT customer_name, sum(amount) AS spent FROM finite_expenses GROUP BY ALL) USING (customer_name)
WHERE customer_name IS NOT NULL
