-- The latest copy of each invoice.
SELECT * FROM invoices
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
