WITH costed_lines AS ${purchases_incremental_load},
chosen_items AS ${stored_items},
outputs AS (
    SELECT 'facturas' AS file, * EXCLUDE (line_no) FROM ${sales_incremental_load}
    UNION ALL BY NAME
    SELECT 'items' AS file, * FROM ${costed_catalog}
    UNION ALL BY NAME
    SELECT 'facturas_proveedor' AS file, * EXCLUDE (bill_id, line_no) FROM costed_lines
)
SELECT * REPLACE (nullif(nombre, '') AS nombre, nullif(cliente, '') AS cliente,
                  nullif(metodo, '') AS metodo, nullif(vendedor, '') AS vendedor,
                  nullif(familia, '') AS familia, nullif(proveedor, '') AS proveedor)
FROM outputs
