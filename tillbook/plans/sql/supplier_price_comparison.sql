SELECT *, (rank() OVER (PARTITION BY nombre ORDER BY promedio))::INT AS price_rank,
       promedio - min(promedio) OVER (PARTITION BY nombre) AS premium
FROM (SELECT nombre, proveedor, count(*) AS line_count, sum(cantidad) AS cantidad,
             ((sum(total) * 10000)::HUGEINT // (sum(cantidad) * 10000)::HUGEINT)::BIGINT AS promedio
      FROM purchase_history
      WHERE nombre IS NOT NULL AND proveedor IS NOT NULL AND cantidad > 0 AND total > 0
      GROUP BY nombre, proveedor)
