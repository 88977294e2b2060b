WITH ends AS (
    SELECT edge_id, src_id AS node_id, src_label AS node_label, edge_type, 'out' AS direction
    FROM attached_edges
    UNION ALL SELECT edge_id, dst_id, dst_label, edge_type, 'in' FROM attached_edges
), degrees AS (
    SELECT node_label, edge_type, direction, node_id, count(edge_id) AS degree
    FROM stored_nodes
    JOIN (SELECT DISTINCT node_label, edge_type, direction FROM ends) USING (node_label)
    LEFT JOIN ends USING (node_id, node_label, edge_type, direction)
    GROUP BY ALL
)
SELECT node_label, edge_type, direction, degree, count(*) AS node_count FROM degrees GROUP BY ALL
