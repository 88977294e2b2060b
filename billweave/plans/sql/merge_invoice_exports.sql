WITH changes AS (
    SELECT fields[1] AS customer_name, integers[2] AS invoice_number,
           TRY_CAST(regexp_replace(fields[3], '[$,]', '', 'g') AS DOUBLE) AS amount,
           dates[4] AS invoice_date, file_id
    FROM delivered_lines
    WHERE feed = 'invoices' AND header = expected
      AND customer_name IS NOT NULL AND invoice_number IS NOT NULL AND invoice_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_name, invoice_number ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS origin FROM cleaned_invoices ANTI JOIN changes USING (customer_name, invoice_number)
UNION ALL BY NAME
SELECT *, 'updated' AS origin FROM changes SEMI JOIN invoices USING (customer_name, invoice_number)
UNION ALL BY NAME
SELECT *, 'inserted' AS origin FROM changes ANTI JOIN invoices USING (customer_name, invoice_number)
