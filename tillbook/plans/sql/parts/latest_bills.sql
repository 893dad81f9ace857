-- The latest copy of each supplier document, if it is a bill.
SELECT * FROM bills
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1 AND type = 'bill'
