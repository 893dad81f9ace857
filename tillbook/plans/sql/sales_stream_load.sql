WITH chosen_invoices AS ${paged_invoices}
SELECT * FROM ${chosen_invoice_lines}
