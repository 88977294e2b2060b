WITH RECURSIVE held(customer_id, company_id, hops) USING KEY (customer_id, company_id) AS (
    SELECT DISTINCT src_id, dst_id, 1 FROM attached_edges WHERE shape = 'Customer OWNS Company'
    UNION ALL
    SELECT DISTINCT held.customer_id, dst_id, held.hops + 1
    FROM held JOIN attached_edges ON src_id = held.company_id AND shape = 'Company OWNS Company'
    ANTI JOIN recurring.held known ON known.customer_id = held.customer_id AND known.company_id = dst_id
)
SELECT customer_id, c.node_name AS customer_name, company_id, k.node_name AS company_name, hops
FROM held JOIN stored_nodes c ON c.node_id = customer_id JOIN stored_nodes k ON k.node_id = company_id
