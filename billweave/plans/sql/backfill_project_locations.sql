WITH own AS (
    SELECT * FROM located_projects
    QUALIFY row_number() OVER (PARTITION BY project_name, customer_name ORDER BY lat, lon) = 1
), usual AS (
    SELECT customer_name, lat, lon FROM located_projects WHERE project_name IS NOT NULL
    GROUP BY customer_name, lat, lon
    QUALIFY row_number() OVER (
        PARTITION BY customer_name ORDER BY count(DISTINCT project_name) DESC, lat, lon) = 1
)
SELECT project_name, customer_name,
       coalesce(own.lat, usual.lat, 0) AS lat, coalesce(own.lon, usual.lon, 0) AS lon,
       CASE WHEN own.lat IS NOT NULL THEN 'project' WHEN usual.lat IS NOT NULL THEN 'customer'
            ELSE 'placeholder' END AS location_source
FROM (SELECT DISTINCT project_name, customer_name FROM accepted_projects)
LEFT JOIN own USING (project_name, customer_name)
LEFT JOIN usual USING (customer_name)
