WITH entries AS (
    SELECT customer_name, project_name, if(isfinite(hours), hours, 0) AS counted, count(*) AS copies
    FROM time_entries GROUP BY employee_name, project_name, customer_name, hours
)
SELECT customer_name, sum(counted * copies) AS raw_hours, sum(counted) AS clean_hours,
       sum(if(listings > 0, counted, 0)) AS matched_hours,
       sum(counted * coalesce(listings, 0)) AS extract_hours
FROM entries
LEFT JOIN (SELECT project_name, customer_name, count(*) AS listings FROM cleaned_projects GROUP BY ALL)
    USING (project_name, customer_name)
GROUP BY ALL
