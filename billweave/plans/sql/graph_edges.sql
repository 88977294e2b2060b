SELECT 'Employee:' || employee_name AS src, 'Project:' || project_name AS dst, 'WORKED_ON' AS edge_type, hours
FROM booked_hours SEMI JOIN accepted_projects USING (project_name)
UNION
SELECT 'Customer:' || customer_name, 'Project:' || project_name, 'OWNS', NULL FROM accepted_projects
UNION
SELECT 'Customer:' || customer_name, invoice_id, 'HAS_INVOICE', NULL FROM readable_invoices
UNION
SELECT 'Employee:' || employee_name, 'Customer:' || customer_name, 'WORKED_FOR', NULL FROM accepted_entries
