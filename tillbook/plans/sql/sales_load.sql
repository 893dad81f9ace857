WITH chosen_invoices AS (SELECT * FROM ${paged_invoices} WHERE date >= DATE '2025-10-08')
SELECT * FROM ${chosen_invoice_lines}
