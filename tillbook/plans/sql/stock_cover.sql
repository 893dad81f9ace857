WITH stocks AS (
    SELECT nombre, sum(cantidad_x) AS stock FROM ${stored_items}
    WHERE nombre IS NOT NULL AND cantidad_x IS NOT NULL GROUP BY nombre
)
SELECT stocks.nombre, stock,
       coalesce(sum(cantidad) FILTER (fecha >= DATE '2024-10-03'), 0) AS sold_90d,
       max(fecha) AS last_sale,
       CASE WHEN sold_90d > 0 THEN (90 * stock * 10000)::HUGEINT // (sold_90d * 10000)::HUGEINT
       END::BIGINT AS cover_days
FROM stocks LEFT JOIN sales_history AS s ON s.nombre = stocks.nombre AND fecha <= DATE '2024-12-31'
GROUP BY stocks.nombre, stock
