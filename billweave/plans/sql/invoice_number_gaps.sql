SELECT customer_name, before + 1 AS gap_start, invoice_number - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_count
FROM (
    SELECT *, lag(invoice_number, 1, 0) OVER (PARTITION BY customer_name ORDER BY invoice_number) AS before
    FROM invoices WHERE customer_name IS NOT NULL AND invoice_number >= 1
)
WHERE invoice_number - before > 1
