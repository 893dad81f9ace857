WITH chosen_invoices AS (
    SELECT * FROM invoices
    WHERE len(items) > 0 AND id NOT IN (SELECT id FROM sales_history)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1
)
SELECT * FROM sales_history
UNION ALL BY NAME
SELECT * FROM ${chosen_invoice_lines}
