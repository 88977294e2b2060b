WITH centred AS (
    SELECT customer_name, invoice_number, invoice_date, amount, median(amount) OVER client AS median_amount
    FROM finite_invoices WHERE customer_name IS NOT NULL AND amount IS NOT NULL
    WINDOW client AS (PARTITION BY customer_name)
    QUALIFY count(*) OVER client >= 5
)
SELECT *, 0.6745 * (amount - median_amount)
          / nullif(median(abs(amount - median_amount)) OVER (PARTITION BY customer_name), 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
