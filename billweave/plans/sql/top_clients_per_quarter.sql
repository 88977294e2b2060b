WITH ranked AS (
    SELECT quarter_start,
           row_number() OVER (PARTITION BY quarter_start ORDER BY total_amount DESC, customer_name)
               AS billing_rank,
           customer_name, total_amount
    FROM (
        SELECT date_trunc('quarter', invoice_date)::DATE AS quarter_start, customer_name,
               round(sum(amount), 2) AS total_amount
        FROM finite_invoices WHERE COLUMNS(* EXCLUDE (invoice_number)) IS NOT NULL GROUP BY ALL
    )
)
SELECT ranked.*, earlier.billing_rank AS previous_rank
FROM ranked
LEFT JOIN ranked earlier ON earlier.customer_name = ranked.customer_name
    AND earlier.quarter_start + INTERVAL 3 MONTH = ranked.quarter_start
WHERE ranked.billing_rank <= 10
