"""The property graph of customers, projects, invoices and employees."""
