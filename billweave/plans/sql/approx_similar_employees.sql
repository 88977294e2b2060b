WITH portfolios AS (
    SELECT *, count(*) OVER (PARTITION BY employee_name) AS size
    FROM (SELECT DISTINCT * EXCLUDE (hours) FROM accepted_entries WHERE project_name IS NOT NULL)
)
SELECT a.employee_name AS employee_a, b.employee_name AS employee_b,
       count(*) / (max(a.size + b.size) - count(*)) AS similarity
FROM portfolios a JOIN portfolios b USING (project_name, customer_name)
WHERE a.employee_name < b.employee_name
GROUP BY ALL HAVING similarity >= 0.5
