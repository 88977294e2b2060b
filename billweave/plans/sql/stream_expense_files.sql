SELECT customer_name, count(*) AS expense_count, sum(amount) FILTER (isfinite(amount)) AS total_amount
FROM (
    SELECT DISTINCT file_id, fields, fields[1] AS customer_name,
                    TRY_CAST(regexp_replace(fields[2], '[$,]', '', 'g') AS DOUBLE) AS amount
    FROM delivered_lines
    WHERE feed = 'expenses' AND is_latest AND header = expected AND dates[3] IS NOT NULL
)
WHERE customer_name IS NOT NULL GROUP BY ALL
