SELECT (SELECT id FROM invoices WHERE date >= DATE '2025-03-01' ORDER BY date, id LIMIT 1)
           AS first_id,
       DATE '2025-09-30' - 3 AS lookback_date,
       (SELECT max(id) FROM invoices WHERE date >= DATE '2025-09-30' - 3) AS latest_id,
       (SELECT max(id) FROM sales_history) AS sales_cursor,
       (SELECT max(bill_id) FROM purchase_history) AS bills_cursor
