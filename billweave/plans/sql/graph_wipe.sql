WITH doomed AS (
    SELECT * FROM stored_nodes WHERE node_label IN ('Customer', 'Project', 'Invoice', 'Employee')
)
SELECT 'node' AS element_kind, node_id AS element_id, node_label AS element_type, false AS blocks_wipe
FROM stored_nodes ANTI JOIN doomed USING (node_id)
UNION ALL
SELECT 'edge', edge_id, edge_type, s.node_id IS NOT NULL OR d.node_id IS NOT NULL
FROM stored_edges LEFT JOIN doomed s ON s.node_id = src_id LEFT JOIN doomed d ON d.node_id = dst_id
WHERE edge_type NOT IN ('HAS_INVOICE', 'WORKED_FOR', 'WORKED_ON')
  AND (edge_type = 'OWNS' AND 'Customer' IN (s.node_label, d.node_label)) IS NOT TRUE
