SELECT CASE grouping(customer_name, project_name, employee_name)
           WHEN 0 THEN 'employee' WHEN 1 THEN 'project' WHEN 3 THEN 'customer' ELSE 'total'
       END AS rollup_level,
       customer_name, project_name, employee_name, count(*) AS entry_count, sum(hours) AS total_hours
FROM cleaned_entries
GROUP BY ROLLUP (customer_name, project_name, employee_name)
HAVING count(*) > 0
