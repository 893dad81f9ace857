WITH costed_lines AS ${purchase_csv_import},
chosen_items AS ${paged_items}
SELECT * FROM ${costed_catalog}
