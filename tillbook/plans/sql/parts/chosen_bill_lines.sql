-- The item lines of chosen_bills.
SELECT try_cast(regexp_extract(line.id, '^[+-]?\d+(\.0*)?$') AS BIGINT) AS id, date AS fecha,
       line.name AS nombre, line.quantity AS cantidad, line.price AS precio, line.total AS total,
       bill.total AS totalFact, provider.name AS proveedor, bill.id AS bill_id,
       (ordinal - 1)::INT AS line_no
FROM (SELECT *, unnest(purchases.items) AS line, generate_subscripts(purchases.items, 1) AS ordinal
      FROM chosen_bills) AS bill
