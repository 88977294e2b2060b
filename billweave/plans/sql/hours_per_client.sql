SELECT customer_name, sum(hours) AS total_hours FROM cleaned_entries GROUP BY ALL
