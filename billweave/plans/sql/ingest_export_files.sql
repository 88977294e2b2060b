WITH typed AS (
    SELECT file_id, line_no, feed, fields,
           fields[list_position(titles, 'Customer_Name')] AS customer_name,
           fields[list_position(titles, 'Project_Name')] AS project_name,
           fields[list_position(titles, 'Employee_Name')] AS employee_name,
           integers[list_position(titles, 'Invoice_Number')] AS invoice_number,
           fields[list_position(titles, 'Amount')] AS amount,
           dates[list_position(titles, 'Date')] AS row_date,
           doubles[list_position(titles, 'Hours')] AS hours,
           doubles[list_position(titles, 'lat')] AS lat,
           doubles[list_position(titles, 'lon')] AS lon
    FROM delivered_lines WHERE is_latest AND header = expected AND line <> header
), judged AS (
    SELECT *, CASE WHEN fields IS NULL THEN 'malformed'
                   WHEN list_count(fields) > list_count([customer_name, project_name, employee_name, amount])
                       + list_count([invoice_number, hours, lat, lon]) + list_count([row_date])
                   THEN 'bad_value' ELSE 'ok' END AS status
    FROM typed
)
SELECT file_id, line_no, feed, status FROM judged WHERE status <> 'ok'
UNION ALL BY NAME
SELECT * EXCLUDE (fields) FROM judged WHERE status = 'ok'
