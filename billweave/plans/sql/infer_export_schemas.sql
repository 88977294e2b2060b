WITH titled AS (
    SELECT file_id, generate_subscripts(titles, 1)::INT AS column_no, unnest(titles) AS column_name
    FROM delivered_files WHERE header <> ''
), cells AS (
    SELECT file_id, line_no, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS cell,
           unnest(integers) AS as_integer, unnest(dates) AS as_date
    FROM delivered_lines
)
SELECT file_id, column_no, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(TRY_CAST(as_integer AS INT)) THEN 'int'
           WHEN count(as_integer) THEN 'bigint'
           WHEN count(*) FILTER (cell SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') THEN 'double'
           WHEN count(as_date) THEN 'date' ELSE 'string' END AS inferred_type,
       count(cell) AS value_count, count(line_no) - count(cell) AS null_count
FROM titled LEFT JOIN cells USING (file_id, column_no)
GROUP BY ALL
