SELECT DISTINCT id, fetched_at, (ordinal - 1)::INT AS line_no, nombre, line.quantity AS cantidad,
       line.total AS total, promedio,
       (line.quantity * promedio - line.total)::DECIMAL(38, 4) AS loss
FROM (SELECT id, fetched_at, unnest(items) AS line, generate_subscripts(items, 1) AS ordinal
      FROM invoices)
JOIN ${history_costs} ON nombre = line.name
WHERE line.quantity > 0 AND line.total < line.quantity * promedio
