WITH stored AS (
    SELECT edge_id, src_id AS customer_id, src_name AS customer_name, dst_id AS invoice_id,
           invoice_number, invoice_date, invoice_amount
    FROM attached_edges WHERE shape = 'Customer HAS_INVOICE Invoice'
), wanted AS (
    SELECT DISTINCT c.node_id AS customer_id, i.node_id AS invoice_id, accepted_invoices.*
    FROM accepted_invoices
    LEFT JOIN (FROM stored_nodes WHERE node_label = 'Invoice') i
        USING (invoice_number, invoice_date, invoice_amount)
    LEFT JOIN stored_nodes c ON c.node_label = 'Customer' AND c.node_name = customer_name
)
SELECT * FROM stored
UNION ALL BY NAME
SELECT * FROM wanted ANTI JOIN stored USING (customer_id, invoice_id)
