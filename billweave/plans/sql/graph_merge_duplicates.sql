WITH keyed AS (
    SELECT node_id, node_label,
           if(node_label = 'Invoice', invoice_number || '|' || invoice_date || '|' || invoice_amount + 0.0,
              node_name) AS natural_key
    FROM stored_nodes
), fused AS (
    SELECT node_id,
           if(natural_key IS NULL, node_id, min(node_id) OVER (PARTITION BY node_label, natural_key)) AS survivor
    FROM keyed
)
SELECT min(edge_id) AS edge_id, s.survivor AS src_id, d.survivor AS dst_id, edge_type,
       if(count(*) = count(hours), sum(hours), NULL) AS hours, count(*) AS merged_count
FROM stored_edges e JOIN fused s ON s.node_id = e.src_id JOIN fused d ON d.node_id = e.dst_id
GROUP BY s.survivor, d.survivor, edge_type
