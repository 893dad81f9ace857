WITH chosen_bills AS (
    SELECT * FROM ${latest_bills} WHERE date BETWEEN DATE '2024-12-24' AND DATE '2025-03-31'
)
SELECT * FROM purchase_history
WHERE (fecha BETWEEN DATE '2024-12-24' AND DATE '2025-03-31') IS NOT TRUE
  AND bill_id NOT IN (SELECT id FROM chosen_bills)
UNION ALL
SELECT * FROM ${chosen_bill_lines}
