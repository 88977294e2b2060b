SELECT 'Customer' AS output_name, count(*) AS row_count
FROM (
    SELECT customer_name FROM accepted_projects
    UNION SELECT customer_name FROM accepted_invoices
    UNION SELECT customer_name FROM accepted_entries
)
UNION ALL SELECT 'Project', count(DISTINCT project_name) FROM accepted_projects
UNION ALL SELECT 'Invoice', count(DISTINCT (invoice_number, invoice_date, invoice_amount)) FROM accepted_invoices
UNION ALL SELECT 'Employee', count(DISTINCT employee_name) FROM accepted_entries
UNION ALL SELECT 'OWNS', count(DISTINCT (customer_name, project_name)) FROM accepted_projects
UNION ALL SELECT 'HAS_INVOICE', count(*) FROM (SELECT DISTINCT * FROM accepted_invoices)
UNION ALL SELECT 'WORKED_FOR', count(DISTINCT (employee_name, customer_name)) FROM accepted_entries
UNION ALL SELECT 'WORKED_ON', count(*) FROM booked_hours SEMI JOIN accepted_projects USING (project_name)
