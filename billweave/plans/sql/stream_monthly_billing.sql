SELECT customer_name, date_trunc('month', invoice_date)::DATE AS month_start,
       count(*) AS invoice_count, sum(amount) AS total_amount
FROM finite_invoices WHERE customer_name IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY ALL
