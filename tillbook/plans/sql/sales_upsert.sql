WITH chosen_invoices AS ${latest_invoices}
SELECT * FROM sales_history WHERE id NOT IN (SELECT id FROM invoices)
UNION ALL
SELECT * FROM ${chosen_invoice_lines}
