SELECT 'Customer:' || customer_name AS node_id, 'Customer' AS node_label, lat, lon
FROM (
    SELECT customer_name FROM accepted_projects
    UNION SELECT customer_name FROM readable_invoices
    UNION SELECT customer_name FROM accepted_entries
)
LEFT JOIN customer_locations USING (customer_name)
UNION SELECT 'Project:' || project_name, 'Project', NULL, NULL FROM accepted_projects
UNION SELECT 'Employee:' || employee_name, 'Employee', NULL, NULL FROM accepted_entries
UNION SELECT invoice_id, 'Invoice', NULL, NULL FROM readable_invoices
