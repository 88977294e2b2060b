WITH worked_on AS (FROM attached_edges WHERE shape = 'Employee WORKED_ON Project'),
     owns AS (FROM attached_edges WHERE shape = 'Customer OWNS Project')
SELECT DISTINCT src_id AS employee_id, src_name AS employee_name,
       dst_id AS customer_id, dst_name AS customer_name,
       (SELECT count(DISTINCT dst_id) FROM worked_on WHERE src_id = e.src_id) AS other_project_count
FROM attached_edges e
WHERE shape = 'Employee WORKED_FOR Customer'
  AND NOT EXISTS (FROM worked_on JOIN owns USING (dst_id)
                  WHERE worked_on.src_id = e.src_id AND owns.src_id = e.dst_id)
