WITH movements AS (
    SELECT *, min(dated) FILTER (is_invoice) OVER (PARTITION BY customer_name) AS first_invoice_date
    FROM (
        SELECT customer_name, invoice_date AS dated, amount, true AS is_invoice FROM finite_invoices
        UNION ALL SELECT customer_name, expense_date, amount, false FROM finite_expenses
    )
    WHERE COLUMNS(*) IS NOT NULL AND dated NOT IN ('1970-01-01', '2099-12-31')
)
SELECT customer_name, first_invoice_date,
       coalesce(sum(amount) FILTER (first_invoice_date IS NULL OR dated < first_invoice_date), 0)
           AS acquisition_cost,
       (first_invoice_date - min(dated) FILTER (dated < first_invoice_date))::INT AS days_to_win,
       coalesce(sum(amount) FILTER (is_invoice AND dated - first_invoice_date <= 364), 0) AS first_year_billed
FROM movements GROUP BY customer_name, first_invoice_date
