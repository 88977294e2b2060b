SELECT project_name, customer_name,
       CASE WHEN project_name IS NULL OR customer_name IS NULL THEN 'missing_name'
            WHEN project_name IN (SELECT project_name FROM projects) THEN 'other_customer'
            ELSE 'unknown_project' END AS reason,
       count(*) AS entry_count, sum(hours) AS total_hours
FROM cleaned_entries ANTI JOIN projects USING (project_name, customer_name)
GROUP BY project_name, customer_name
