WITH kept AS (
    SELECT file_id, count(*) AS copies,
           TRY_CAST(regexp_replace(fields[list_position(titles, 'Amount')], '[$,]', '', 'g') AS DOUBLE)
               AS amount,
           len([t FOR t IN ['lat', 'lon']
                IF list_contains(titles, t) AND coalesce(fields[list_position(titles, t)], 'NaN') = 'NaN'])
               AS filled
    FROM delivered_lines WHERE fields IS NOT NULL GROUP BY file_id, titles, fields
)
SELECT file_id, coalesce(sum(copies), 0)::BIGINT AS records_read, count(copies) AS records_kept,
       sum(amount) AS total_amount, coalesce(sum(filled), 0)::BIGINT AS filled_count
FROM delivered_files LEFT JOIN kept USING (file_id)
WHERE header <> '' GROUP BY ALL
