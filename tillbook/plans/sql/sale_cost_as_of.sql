WITH prices AS (
    SELECT nombre, fecha, max(unit_cost) AS price,
           lead(fecha) OVER (PARTITION BY nombre ORDER BY fecha) AS next_fecha
    FROM ${priced_purchases} WHERE fecha IS NOT NULL GROUP BY nombre, fecha
)
SELECT s.id, s.line_no, s.fecha, s.nombre, s.cantidad, s.total, p.fecha AS fecha_ult_compra,
       p.price AS precio_ult_compra, (s.total - s.cantidad * p.price)::DECIMAL(38, 4) AS margin
FROM sales_history AS s
LEFT JOIN prices AS p
    ON p.nombre = s.nombre AND p.fecha <= s.fecha AND s.fecha < coalesce(p.next_fecha, 'infinity')
