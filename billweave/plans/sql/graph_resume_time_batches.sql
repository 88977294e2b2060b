WITH batches AS (
    SELECT file_id FROM delivered_files WHERE feed = 'time_entries' AND header = expected
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at, file_id) = 1
), entries AS (
    SELECT DISTINCT file_id, fields[1] AS employee_name, fields[2] AS project_name,
                    fields[3] AS customer_name, doubles[4] AS hours
    FROM delivered_lines SEMI JOIN batches USING (file_id) WHERE line <> header
)
SELECT employee_name, project_name, if(count(*) = count(hours), sum(hours), NULL) AS hours,
       count(DISTINCT file_id) AS batch_count
FROM entries SEMI JOIN accepted_projects USING (project_name)
WHERE employee_name IS NOT NULL AND customer_name IS NOT NULL
GROUP BY ALL
