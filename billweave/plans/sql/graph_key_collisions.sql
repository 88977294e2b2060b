SELECT node_label, project_name, invoice_number, invoice_date, invoice_amount, customer_name,
       count(*) OVER (PARTITION BY project_name, invoice_number, invoice_date, invoice_amount)
           AS customer_count
FROM (
    SELECT 'Project' AS node_label, project_name, customer_name FROM accepted_projects
    UNION BY NAME
    SELECT 'Invoice' AS node_label, * FROM accepted_invoices
)
QUALIFY customer_count > 1
