WITH dated AS (
    SELECT customer_name, amount, date_trunc('quarter', invoice_date)::DATE AS quarter_start,
           min(quarter_start) OVER (PARTITION BY customer_name) AS cohort_start
    FROM finite_invoices
    WHERE customer_name IS NOT NULL AND amount IS NOT NULL
      AND invoice_date NOT IN ('1970-01-01', '2099-12-31')
)
SELECT cohort_start, datediff('quarter', cohort_start, quarter_start)::INT AS quarters_since, cohort_size,
       count(DISTINCT customer_name) AS active_customers, sum(amount) AS billed,
       active_customers / cohort_size AS retention
FROM dated
JOIN (SELECT cohort_start, count(DISTINCT customer_name) AS cohort_size FROM dated GROUP BY ALL)
    USING (cohort_start)
GROUP BY cohort_start, quarters_since, cohort_size
