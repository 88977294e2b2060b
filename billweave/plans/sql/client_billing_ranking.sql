SELECT *, row_number() OVER ranking AS billing_rank,
       sum(total_amount) OVER ranking / nullif(round(sum(total_amount) OVER (), 2), 0) AS cumulative_share
FROM (
    SELECT customer_name, count(*) AS invoice_count, round(sum(amount), 2) AS total_amount
    FROM finite_invoices WHERE customer_name IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)
WINDOW ranking AS (ORDER BY total_amount DESC, customer_name)
