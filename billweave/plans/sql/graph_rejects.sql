SELECT feed, missing_key, customer_name, project_name, employee_name, invoice_number, invoice_date,
       amount, hours, lat, lon
FROM (
    SELECT DISTINCT 'projects' AS feed, *,
           CASE WHEN customer_name IS NULL THEN 'customer_name'
                WHEN project_name IS NULL THEN 'project_name' END AS missing_key
    FROM projects
    UNION ALL BY NAME
    SELECT DISTINCT 'invoices' AS feed, *,
           CASE WHEN customer_name IS NULL THEN 'customer_name'
                WHEN invoice_number IS NULL THEN 'invoice_number'
                WHEN invoice_date IS NULL THEN 'invoice_date'
                WHEN TRY_CAST(regexp_replace(amount, '[$,]', '', 'g') AS DOUBLE) IS NULL THEN 'amount'
           END AS missing_key
    FROM invoices
    UNION ALL BY NAME
    SELECT DISTINCT 'time_entries' AS feed, *,
           CASE WHEN employee_name IS NULL THEN 'employee_name'
                WHEN customer_name IS NULL THEN 'customer_name' END AS missing_key
    FROM time_entries
)
WHERE missing_key IS NOT NULL
