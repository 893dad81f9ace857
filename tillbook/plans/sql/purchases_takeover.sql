WITH costed_lines AS (
    SELECT * FROM ${purchase_csv_import}
    UNION ALL BY NAME
    SELECT * FROM ${purchases_incremental_load}
), chosen_items AS ${stored_items},
origins AS (
    SELECT nombre, count(record_no) AS file_lines, count(bill_id) AS newer_lines
    FROM costed_lines GROUP BY nombre
)
SELECT * FROM ${costed_catalog} JOIN origins USING (nombre)
