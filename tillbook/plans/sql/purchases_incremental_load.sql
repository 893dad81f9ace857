WITH chosen_bills AS (
    SELECT * FROM bills
    WHERE type = 'bill' AND len(purchases.items) > 0
      AND id NOT IN (SELECT bill_id FROM purchase_history)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1
)
SELECT * FROM purchase_history
UNION ALL
SELECT * FROM ${chosen_bill_lines}
