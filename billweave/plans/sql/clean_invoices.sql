SELECT * FROM cleaned_invoices
