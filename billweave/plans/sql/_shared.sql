-- Named subqueries that every statement in this folder may use.
cleaned_invoices AS (
    SELECT * REPLACE (TRY_CAST(regexp_replace(amount, '[$,]', '', 'g') AS DOUBLE) AS amount)
    FROM (SELECT DISTINCT * FROM invoices)
),
cleaned_expenses AS (
    SELECT * REPLACE (TRY_CAST(regexp_replace(amount, '[$,]', '', 'g') AS DOUBLE) AS amount)
    FROM (SELECT DISTINCT * FROM expenses)
),
cleaned_entries AS (
    SELECT DISTINCT * FROM time_entries
),
cleaned_projects AS (
    SELECT project_name, customer_name,
           if(lat IS NULL OR isnan(lat), 0, lat) AS lat, if(lon IS NULL OR isnan(lon), 0, lon) AS lon
    FROM (SELECT DISTINCT * FROM projects)
),
finite_invoices AS (
    SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount) FROM cleaned_invoices
),
finite_expenses AS (
    SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount) FROM cleaned_expenses
),
located_projects AS (
    SELECT * FROM projects
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
      AND NOT isnan(lat) AND NOT isnan(lon)
),
client_returns AS (
    SELECT customer_name, total_amount, total_hours, total_amount / nullif(total_hours, 0) AS roi
    FROM (SELECT customer_name, sum(amount) AS total_amount FROM cleaned_invoices GROUP BY ALL)
    JOIN (SELECT customer_name, sum(hours) AS total_hours FROM cleaned_entries GROUP BY ALL)
        USING (customer_name)
),
accepted_projects AS (
    SELECT * FROM cleaned_projects WHERE project_name IS NOT NULL AND customer_name IS NOT NULL
),
accepted_invoices AS (
    SELECT customer_name, invoice_number, invoice_date, amount AS invoice_amount
    FROM cleaned_invoices WHERE COLUMNS(*) IS NOT NULL
),
accepted_entries AS (
    SELECT * FROM cleaned_entries WHERE employee_name IS NOT NULL AND customer_name IS NOT NULL
),
customer_locations AS (
    SELECT customer_name, lat, lon FROM accepted_projects
    QUALIFY row_number() OVER (PARTITION BY customer_name ORDER BY project_name, lat, lon) = 1
),
booked_hours AS (
    SELECT employee_name, project_name, if(count(*) = count(hours), sum(hours), NULL) AS hours
    FROM accepted_entries GROUP BY ALL
),
readable_invoices AS (
    SELECT customer_name,
           'Invoice:' || invoice_number || '|' || invoice_date || '|'
               || round(invoice_amount::VARCHAR::DECIMAL(38, 20), 2) AS invoice_id
    FROM accepted_invoices WHERE abs(invoice_amount) < 1e13
),
attached_edges AS (
    SELECT e.*, s.node_label AS src_label, s.node_name AS src_name, d.node_label AS dst_label,
           d.node_name AS dst_name, d.invoice_number, d.invoice_date, d.invoice_amount,
           s.node_label || ' ' || edge_type || ' ' || d.node_label AS shape
    FROM stored_edges e
    JOIN stored_nodes s ON s.node_id = src_id
    JOIN stored_nodes d ON d.node_id = dst_id
),
feed_headers(feed, expected) AS (
    VALUES ('projects', 'Project_Name,Customer_Name,lat,lon'),
           ('invoices', 'Customer_Name,Invoice_Number,Amount,Date'),
           ('expenses', 'Customer_Name,Amount,Date'),
           ('time_entries', 'Employee_Name,Project_Name,Customer_Name,Hours')
),
delivered_files AS (
    SELECT file_id, feed, file_name, received_at, expected,
           regexp_split_to_array(regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', ''), '\r?\n') AS lines,
           lines[1] AS header, string_split(header, ',') AS titles,
           row_number() OVER (PARTITION BY feed, file_name ORDER BY received_at DESC, file_id DESC) = 1
               AS is_latest
    FROM export_files LEFT JOIN feed_headers USING (feed)
),
delivered_lines AS (
    SELECT * EXCLUDE (quoted),
           if(regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') AND len(quoted) = len(titles),
              [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN quoted], NULL) AS fields,
           [if(f SIMILAR TO '[+-]?\d+', TRY_CAST(f AS BIGINT), NULL) FOR f IN fields] AS integers,
           [TRY_CAST(f AS DOUBLE) FOR f IN fields] AS doubles,
           [if(f SIMILAR TO '\d{4}-\d\d-\d\d' AND f > '0001', TRY_CAST(f AS DATE), NULL) FOR f IN fields]
               AS dates
    FROM (
        SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS quoted
        FROM (
            SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM delivered_files WHERE header <> ''
        )
        WHERE line_no > 1 AND line <> ''
    )
)
