WITH sites AS (
    SELECT * FROM located_projects
    QUALIFY row_number() OVER (PARTITION BY project_name, customer_name ORDER BY lat, lon) = 1
)
SELECT floor(lat)::INT AS cell_lat, floor(lon)::INT AS cell_lon,
       count(DISTINCT (project_name, customer_name)) AS project_count,
       count(DISTINCT customer_name) AS customer_count, count(DISTINCT employee_name) AS employee_count,
       coalesce(sum(hours) FILTER (isfinite(hours)), 0) AS total_hours
FROM (SELECT DISTINCT project_name, customer_name FROM accepted_projects)
LEFT JOIN sites USING (project_name, customer_name)
LEFT JOIN cleaned_entries USING (project_name, customer_name)
GROUP BY ALL
