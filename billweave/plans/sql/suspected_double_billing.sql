SELECT *, lag(invoice_number) OVER same_amount AS earlier_number,
       (invoice_date - lag(invoice_date) OVER same_amount)::INT AS days_apart
FROM (
    SELECT customer_name, invoice_number, amount, min(invoice_date) AS invoice_date
    FROM finite_invoices WHERE COLUMNS(*) IS NOT NULL AND amount > 0 GROUP BY ALL
)
WINDOW same_amount AS (PARTITION BY customer_name, amount ORDER BY invoice_date, invoice_number)
QUALIFY days_apart <= 7
