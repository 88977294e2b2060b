WITH worked AS (
    SELECT project_name, customer_name, employee_name, sum(hours) AS hours
    FROM cleaned_entries WHERE isfinite(hours) AND hours > 0 GROUP BY ALL
)
SELECT a.employee_name AS employee_a, b.employee_name AS employee_b,
       count(*) AS shared_projects, sum(least(a.hours, b.hours)) AS shared_hours
FROM worked a JOIN worked b USING (project_name, customer_name)
WHERE a.employee_name < b.employee_name GROUP BY ALL
