WITH chosen_invoices AS (SELECT * FROM invoices)
SELECT * FROM ${chosen_invoice_lines}
