WITH days AS (
    SELECT nombre, fecha AS day, max(unit_cost) AS price
    FROM ${priced_purchases} WHERE nombre IS NOT NULL AND fecha IS NOT NULL GROUP BY ALL
), suppliers_to_date AS (
    SELECT nombre, day, price, proveedor, count(*) AS line_count,
           sum(total) AS total, sum(cantidad) AS cantidad
    FROM days JOIN purchase_history USING (nombre) WHERE fecha <= day GROUP BY ALL
)
SELECT nombre, day AS fecha_ult_compra,
       lead(day) OVER (PARTITION BY nombre ORDER BY day) AS valid_to,
       first(proveedor ORDER BY line_count DESC, proveedor)
           FILTER (proveedor IS NOT NULL) AS proveedor,
       ((coalesce(sum(total), 0) * 10000)::HUGEINT
        // nullif((sum(cantidad) * 10000)::HUGEINT, 0))::BIGINT AS promedio,
       price AS precio_ult_compra
FROM suppliers_to_date GROUP BY nombre, day, price
