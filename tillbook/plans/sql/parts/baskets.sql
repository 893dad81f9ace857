-- The distinct names on each invoice.
SELECT DISTINCT id, nombre FROM sales_history WHERE nombre IS NOT NULL
