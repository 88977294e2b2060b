SELECT src_id AS customer_id, src_name AS customer_name, dst_id AS company_id, dst_name AS company_name,
       bool_and(edge_type = 'OWNS') AS is_new
FROM attached_edges
WHERE shape = 'Customer BELONGS_TO Company'
   OR shape = 'Customer OWNS Company' AND src_name IN (SELECT customer_name FROM accepted_entries)
GROUP BY ALL
