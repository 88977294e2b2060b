SELECT customer_name, sum(amount) AS total_amount FROM cleaned_invoices GROUP BY ALL
