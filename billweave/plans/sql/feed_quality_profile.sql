WITH cells AS (
    SELECT 'projects' AS feed, unnest(['project_name', 'customer_name', 'lat', 'lon']) AS column_name,
           unnest([project_name, customer_name, (lat + 0.0)::VARCHAR, (lon + 0.0)::VARCHAR]) AS cell
    FROM projects
    UNION ALL
    SELECT 'invoices', unnest(['customer_name', 'invoice_number', 'amount', 'invoice_date']),
           unnest([customer_name, invoice_number::VARCHAR, amount, invoice_date::VARCHAR])
    FROM invoices
    UNION ALL
    SELECT 'expenses', unnest(['customer_name', 'amount', 'expense_date']),
           unnest([customer_name, amount, expense_date::VARCHAR])
    FROM expenses
    UNION ALL
    SELECT 'time_entries', unnest(['employee_name', 'project_name', 'customer_name', 'hours']),
           unnest([employee_name, project_name, customer_name, (hours + 0.0)::VARCHAR])
    FROM time_entries
), feed_columns AS (
    SELECT 'projects' AS feed, unnest(['project_name', 'customer_name', 'lat', 'lon']) AS column_name,
           (SELECT count(*) FROM cleaned_projects) AS distinct_rows
    UNION ALL SELECT 'invoices', unnest(['customer_name', 'invoice_number', 'amount', 'invoice_date']),
           (SELECT count(*) FROM cleaned_invoices)
    UNION ALL SELECT 'expenses', unnest(['customer_name', 'amount', 'expense_date']),
           (SELECT count(*) FROM cleaned_expenses)
    UNION ALL SELECT 'time_entries', unnest(['employee_name', 'project_name', 'customer_name', 'hours']),
           (SELECT count(*) FROM cleaned_entries)
)
SELECT feed, column_name, count(cells.feed) AS row_count, row_count - distinct_rows AS repeated_rows,
       row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       count(cell) FILTER (CASE
           WHEN column_name LIKE '%name' THEN cell = '' OR cell LIKE ' %' OR cell LIKE '% '
           WHEN column_name LIKE '%date' THEN cell IN ('1970-01-01', '2099-12-31')
           WHEN column_name = 'lat' THEN abs(figure) > 90
           WHEN column_name = 'lon' THEN abs(figure) > 180
           WHEN column_name = 'invoice_number' THEN figure < 1
           WHEN column_name = 'hours' THEN figure < 0 OR NOT isfinite(figure)
           ELSE figure IS NULL OR NOT isfinite(figure) END) AS invalid_count
FROM feed_columns
LEFT JOIN (SELECT *, TRY_CAST(regexp_replace(cell, '[$,]', '', 'g') AS DOUBLE) AS figure FROM cells) cells
    USING (feed, column_name)
GROUP BY feed, column_name, distinct_rows
