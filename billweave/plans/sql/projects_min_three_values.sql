SELECT DISTINCT * FROM projects
WHERE if(project_name IS NOT NULL, 1, 0) + if(customer_name IS NOT NULL, 1, 0)
    + if(NOT isnan(lat), 1, 0) + if(NOT isnan(lon), 1, 0) >= 3
