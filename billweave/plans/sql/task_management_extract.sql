SELECT nullif(project_name, '') AS project_name, nullif(customer_name, '') AS customer_name, lat, lon
FROM cleaned_projects
