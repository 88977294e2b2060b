WITH stored AS (
    SELECT edge_id, src_id AS customer_id, src_name AS customer_name, lat, lon,
           dst_id AS project_id, dst_name AS project_name
    FROM attached_edges JOIN stored_nodes ON node_id = src_id WHERE shape = 'Customer OWNS Project'
), wanted AS (
    SELECT DISTINCT c.node_id AS customer_id, customer_name,
           if(c.node_id IS NULL, fresh.lat, c.lat) AS lat, if(c.node_id IS NULL, fresh.lon, c.lon) AS lon,
           p.node_id AS project_id, project_name
    FROM accepted_projects
    JOIN customer_locations fresh USING (customer_name)
    LEFT JOIN stored_nodes c ON c.node_label = 'Customer' AND c.node_name = customer_name
    LEFT JOIN stored_nodes p ON p.node_label = 'Project' AND p.node_name = project_name
)
SELECT * FROM stored
UNION ALL BY NAME
SELECT * FROM wanted ANTI JOIN stored USING (customer_id, project_id)
