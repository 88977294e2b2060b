WITH paused AS (
    SELECT *, invoice_date - lag(invoice_date) OVER (PARTITION BY customer_name ORDER BY invoice_date) AS pause
    FROM finite_invoices WHERE customer_name IS NOT NULL AND invoice_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 90) OVER (PARTITION BY customer_name ORDER BY invoice_date) AS spell
    FROM paused
)
SELECT customer_name, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       count(*) AS invoice_count, sum(amount) AS total_amount
FROM numbered GROUP BY customer_name, spell
