SELECT nullif(project_name, '') AS project_name, nullif(customer_name, '') AS customer_name, lat, lon,
       nullif(employee_name, '') AS employee_name, hours
FROM cleaned_projects JOIN cleaned_entries USING (project_name, customer_name)
