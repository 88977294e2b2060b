SELECT * FROM client_returns
