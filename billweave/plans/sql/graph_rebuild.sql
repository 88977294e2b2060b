SELECT edge_type, customer_name, lat, lon, project_name, employee_name,
       invoice_number, invoice_date, invoice_amount, hours
FROM (
    SELECT DISTINCT 'OWNS' AS edge_type, customer_name, project_name FROM accepted_projects
    UNION ALL BY NAME
    SELECT DISTINCT 'HAS_INVOICE' AS edge_type, * FROM accepted_invoices
    UNION ALL BY NAME
    SELECT DISTINCT 'WORKED_FOR' AS edge_type, employee_name, customer_name FROM accepted_entries
    UNION ALL BY NAME
    SELECT 'WORKED_ON' AS edge_type, * FROM booked_hours SEMI JOIN accepted_projects USING (project_name)
)
LEFT JOIN customer_locations USING (customer_name)
