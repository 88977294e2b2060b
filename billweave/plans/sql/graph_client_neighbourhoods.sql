WITH members AS (
    SELECT node_id AS customer_id, node_id FROM stored_nodes WHERE node_label = 'Customer'
    UNION SELECT src_id, dst_id FROM attached_edges WHERE src_label = 'Customer'
    UNION SELECT dst_id, src_id FROM attached_edges WHERE dst_label = 'Customer'
), inner_edges AS (
    SELECT s.customer_id, e.* FROM stored_edges e
    JOIN members s ON s.node_id = src_id
    JOIN members d ON d.node_id = dst_id AND d.customer_id = s.customer_id
)
SELECT * FROM (SELECT customer_id, count(*) AS node_count FROM members GROUP BY ALL)
LEFT JOIN inner_edges USING (customer_id)
