SELECT customer_name, invoice_number, count(*) AS row_count,
       CASE WHEN count(DISTINCT [amount]) > 1 THEN 'amount'
            WHEN count(DISTINCT [invoice_date]) > 1 THEN 'date' ELSE 'format' END AS conflict_kind,
       min(amount) AS min_amount, max(amount) AS max_amount, sum(amount) - max(amount) AS excess_amount
FROM finite_invoices WHERE customer_name IS NOT NULL AND invoice_number IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
