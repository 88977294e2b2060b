SELECT customer_name, sum(amount) AS total_amount FROM cleaned_invoices
GROUP BY ALL
ORDER BY total_amount DESC NULLS LAST, customer_name NULLS FIRST
LIMIT 1
