SELECT * FROM client_returns ORDER BY roi DESC NULLS LAST, customer_name LIMIT 1
