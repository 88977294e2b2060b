WITH fresh AS (
    SELECT customer_name, 'OWNS' AS edge_type, project_name AS other FROM accepted_projects
    UNION SELECT customer_name, 'WORKED_FOR', employee_name FROM accepted_entries
    UNION SELECT customer_name, 'HAS_INVOICE',
                 invoice_number || '|' || invoice_date || '|' || invoice_amount + 0.0
          FROM accepted_invoices
), stored AS (
    SELECT src_name AS customer_name, edge_type, dst_name AS other
          FROM attached_edges WHERE shape = 'Customer OWNS Project'
    UNION SELECT dst_name, edge_type, src_name
          FROM attached_edges WHERE shape = 'Employee WORKED_FOR Customer'
    UNION SELECT src_name, edge_type, invoice_number || '|' || invoice_date || '|' || invoice_amount + 0.0
          FROM attached_edges WHERE shape = 'Customer HAS_INVOICE Invoice'
)
SELECT customer_name, edge_type, count(*) FILTER (stored.other IS NULL) AS added_count,
       count(*) FILTER (fresh.other IS NULL) AS removed_count,
       count(*) FILTER (fresh.other = stored.other) AS kept_count
FROM fresh
FULL JOIN (FROM stored WHERE COLUMNS(*) IS NOT NULL) stored USING (customer_name, edge_type, other)
GROUP BY ALL
