SELECT * FROM cleaned_projects JOIN cleaned_entries USING (project_name, customer_name)
