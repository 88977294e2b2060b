WITH owned AS (
    SELECT DISTINCT src_id AS owner_id, dst_id FROM attached_edges WHERE shape = 'Customer OWNS Project'
), billed AS (
    SELECT DISTINCT src_id, dst_id, invoice_amount AS amount
    FROM attached_edges WHERE shape = 'Customer HAS_INVOICE Invoice'
)
SELECT node_id AS customer_id, node_name AS customer_name,
       (SELECT count(*) FROM owned WHERE owner_id = node_id) AS project_count,
       (SELECT count(*) FROM billed WHERE src_id = node_id) AS invoice_count,
       (SELECT coalesce(sum(amount), 0) FROM billed WHERE src_id = node_id) AS total_billed,
       (SELECT count(DISTINCT src_id) FROM attached_edges
        WHERE shape = 'Employee WORKED_FOR Customer' AND dst_id = node_id) AS employee_count,
       (SELECT coalesce(sum(hours), 0) FROM attached_edges JOIN owned USING (dst_id)
        WHERE shape = 'Employee WORKED_ON Project' AND owner_id = node_id) AS project_hours
FROM stored_nodes WHERE node_label = 'Customer'
