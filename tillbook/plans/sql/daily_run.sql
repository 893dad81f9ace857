WITH sold_lines AS ${sales_incremental_load},
costed_lines AS ${purchases_incremental_load},
chosen_items AS ${stored_items}
SELECT * FROM ${control_totals}
