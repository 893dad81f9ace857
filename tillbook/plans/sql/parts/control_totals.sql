-- The control totals of sold_lines, costed_lines and the catalog of the chosen_items.
SELECT 'sales_lines' AS table_name, count(*) AS row_count, count(DISTINCT nombre) AS product_count,
       coalesce(sum(total), 0) AS amount, max(fecha) AS last_date
FROM sold_lines
UNION ALL
SELECT 'purchase_lines', count(*), count(DISTINCT nombre), coalesce(sum(total), 0), max(fecha)
FROM costed_lines
UNION ALL
SELECT 'item_catalog', count(*), count(DISTINCT nombre), coalesce(sum(promedio), 0)::DECIMAL(38, 4),
       max(fecha_ult_compra)
FROM ${costed_catalog}
