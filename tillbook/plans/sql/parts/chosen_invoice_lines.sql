-- The lines of chosen_invoices.
SELECT id, date AS fecha, datetime AS hora, line.name AS nombre, line.price AS precio,
       line.quantity AS cantidad, line.total AS total, client.name AS cliente,
       totalPaid AS totalFact, paymentMethod AS metodo,
       CASE WHEN seller IS NULL THEN 'No se ha registrado un vendedor' ELSE seller.name END
           AS vendedor,
       (ordinal - 1)::INT AS line_no
FROM (SELECT *, unnest(items) AS line, generate_subscripts(items, 1) AS ordinal
      FROM chosen_invoices)
