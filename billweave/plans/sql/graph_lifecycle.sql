WITH records AS (
    SELECT h.feed, fields, integers, doubles, dates
    FROM delivered_lines l JOIN feed_headers h ON h.expected = l.header WHERE line <> header
), owned AS (
    SELECT unnest(['rebuilt', 'merged']) AS stage, customer_name, project_name FROM accepted_projects
    UNION SELECT 'merged', fields[2], fields[1] FROM records WHERE feed = 'projects' AND list_count(fields[:2]) = 2
), billed AS (
    SELECT * FROM (
        SELECT unnest(['rebuilt', 'merged']) AS stage, * FROM accepted_invoices
        UNION SELECT 'merged', fields[1], integers[2], dates[4],
                     TRY_CAST(regexp_replace(fields[3], '[$,]', '', 'g') AS DOUBLE)
        FROM records WHERE feed = 'invoices'
    ) WHERE COLUMNS(*) IS NOT NULL
), booked AS (
    SELECT unnest(['rebuilt', 'merged']) AS stage, employee_name, p.project_name, customer_name, hours
    FROM accepted_entries e
    LEFT JOIN (SELECT DISTINCT project_name FROM accepted_projects) p ON p.project_name = e.project_name
    UNION ALL SELECT DISTINCT 'merged', fields[1], fields[2], fields[3], doubles[4]
    FROM records WHERE feed = 'time_entries' AND fields[1] IS NOT NULL AND fields[3] IS NOT NULL
), worked_on AS (
    SELECT stage, employee_name, project_name, sum(hours) AS hours FROM booked
    GROUP BY ALL HAVING count(*) = count(hours)
), contributions AS (
    SELECT stage, customer_name, 'project' AS kind, sum(hours) AS hours
    FROM owned LEFT JOIN worked_on USING (stage, project_name) GROUP BY stage, customer_name, project_name
    UNION ALL SELECT stage, customer_name, 'invoice', NULL FROM billed
    UNION ALL SELECT stage, customer_name, 'employee', NULL FROM booked GROUP BY stage, customer_name, employee_name
)
SELECT stage, customer_name, count(*) FILTER (kind = 'project') AS project_count,
       count(*) FILTER (kind = 'invoice') AS invoice_count, count(*) FILTER (kind = 'employee') AS employee_count,
       coalesce(sum(hours), 0) AS project_hours
FROM contributions GROUP BY ALL
