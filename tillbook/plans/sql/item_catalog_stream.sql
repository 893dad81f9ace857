WITH chosen_bills AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1 AND type = 'bill'
),
costed_lines AS ${chosen_bill_lines},
chosen_items AS ${stored_items}
SELECT * FROM ${costed_catalog}
