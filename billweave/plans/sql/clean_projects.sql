SELECT * FROM cleaned_projects
