SELECT DISTINCT 'WORKED_FOR' AS edge_type, employee_name, customer_name AS target_name, NULL::DOUBLE AS hours
FROM accepted_entries
UNION ALL
SELECT 'WORKED_ON', * FROM booked_hours SEMI JOIN accepted_projects USING (project_name)
