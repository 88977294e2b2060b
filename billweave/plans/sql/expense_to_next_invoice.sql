SELECT e.customer_name, expense_date, amount, invoice_number, invoice_date,
       (invoice_date - expense_date)::INT AS days_to_invoice
FROM cleaned_expenses e
ASOF LEFT JOIN (
    SELECT customer_name, invoice_date, min(invoice_number) AS invoice_number
    FROM invoices WHERE invoice_number IS NOT NULL GROUP BY ALL
) i ON e.customer_name = i.customer_name AND expense_date <= invoice_date
