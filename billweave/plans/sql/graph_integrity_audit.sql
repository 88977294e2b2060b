WITH keyed AS (
    SELECT node_id, node_label,
           if(node_label = 'Invoice', invoice_number || '|' || invoice_date || '|' || invoice_amount + 0.0,
              node_name) AS natural_key
    FROM stored_nodes
)
SELECT 'node' AS element_kind, node_id AS element_id, 'missing_key' AS problem
FROM keyed WHERE natural_key IS NULL
UNION ALL
SELECT 'node', node_id, 'repeated_key' FROM keyed WHERE natural_key IS NOT NULL
QUALIFY node_id > min(node_id) OVER (PARTITION BY node_label, natural_key)
UNION ALL
SELECT 'edge', edge_id, 'dangling' FROM stored_edges ANTI JOIN attached_edges USING (edge_id)
UNION ALL
SELECT 'edge', edge_id, 'parallel' FROM stored_edges
QUALIFY edge_id > min(edge_id) OVER (PARTITION BY src_id, dst_id, edge_type)
UNION ALL
SELECT 'edge', edge_id, 'loop' FROM stored_edges WHERE src_id = dst_id
UNION ALL
SELECT 'edge', edge_id, 'wrong_labels' FROM attached_edges
WHERE edge_type IN ('OWNS', 'HAS_INVOICE', 'WORKED_FOR', 'WORKED_ON', 'BELONGS_TO')
  AND shape NOT IN ('Customer OWNS Project', 'Customer OWNS Company', 'Company OWNS Company',
                    'Customer HAS_INVOICE Invoice', 'Employee WORKED_FOR Customer',
                    'Employee WORKED_ON Project', 'Customer BELONGS_TO Company')
