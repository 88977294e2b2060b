WITH stored AS (
    SELECT edge_type, edge_id, src_id AS employee_id, src_name AS employee_name, dst_id AS target_id,
           dst_name AS target_name, if(edge_type = 'WORKED_ON', hours, NULL) AS hours
    FROM attached_edges WHERE shape IN ('Employee WORKED_FOR Customer', 'Employee WORKED_ON Project')
), targets AS (
    SELECT DISTINCT 'WORKED_FOR' AS edge_type, employee_name, node_id AS target_id,
           customer_name AS target_name, NULL AS hours
    FROM accepted_entries LEFT JOIN stored_nodes ON node_label = 'Customer' AND node_name = customer_name
    UNION ALL
    SELECT 'WORKED_ON', employee_name, node_id, project_name, hours
    FROM booked_hours JOIN stored_nodes ON node_label = 'Project' AND node_name = project_name
), wanted AS (
    SELECT targets.*, node_id AS employee_id
    FROM targets LEFT JOIN stored_nodes ON node_label = 'Employee' AND node_name = employee_name
)
SELECT edge_type, edge_id, employee_id, coalesce(stored.employee_name, wanted.employee_name) AS employee_name,
       target_id, coalesce(stored.target_name, wanted.target_name) AS target_name,
       if(edge_id IS NULL, 0, stored.hours) + if(wanted.edge_type IS NULL, 0, wanted.hours) AS hours
FROM stored FULL JOIN wanted USING (edge_type, employee_id, target_id)
