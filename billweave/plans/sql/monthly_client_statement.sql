WITH monthly AS (
    SELECT customer_name, date_trunc('month', dated)::DATE AS month_start,
           sum(billed) AS billed, sum(spent) AS spent
    FROM (
        SELECT customer_name, invoice_date AS dated, amount AS billed, 0 AS spent FROM finite_invoices
        UNION ALL SELECT customer_name, expense_date, 0, amount FROM finite_expenses
    )
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT m.*, sum(m.billed - m.spent) OVER (PARTITION BY m.customer_name ORDER BY m.month_start) AS running_net,
       earlier.billed AS billed_year_before
FROM monthly m
LEFT JOIN monthly earlier
    ON earlier.customer_name = m.customer_name AND earlier.month_start + INTERVAL 1 YEAR = m.month_start
