SELECT DISTINCT * FROM projects
