WITH RECURSIVE adjacent AS (
    SELECT src_id, dst_id FROM attached_edges UNION SELECT dst_id, src_id FROM attached_edges
), smallest(node_id, component_id) USING KEY (node_id) AS (
    SELECT node_id, node_id FROM stored_nodes
    UNION ALL
    SELECT dst_id, min(smallest.component_id)
    FROM smallest
    JOIN adjacent ON src_id = smallest.node_id
    JOIN recurring.smallest known ON known.node_id = dst_id AND smallest.component_id < known.component_id
    GROUP BY dst_id
)
SELECT node_id, node_label, component_id, count(*) OVER piece AS component_size,
       count(*) FILTER (node_label = 'Customer') OVER piece AS customer_count
FROM stored_nodes JOIN smallest USING (node_id)
WINDOW piece AS (PARTITION BY component_id)
