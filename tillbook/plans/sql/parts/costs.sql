-- Each product's costs over costed_lines. Scaling to whole numbers keeps the quotients exact.
WITH sums AS (
    SELECT nombre, coalesce(sum(cantidad), 0) AS cantidad, coalesce(sum(total), 0) AS total,
           max(fecha) AS fecha_ult_compra
    FROM costed_lines WHERE nombre IS NOT NULL GROUP BY nombre
), usual AS (
    SELECT nombre, proveedor FROM costed_lines WHERE proveedor IS NOT NULL
    GROUP BY nombre, proveedor
    QUALIFY row_number() OVER (PARTITION BY nombre ORDER BY count(*) DESC, proveedor) = 1
), prices AS (
    SELECT nombre, fecha AS fecha_ult_compra,
           max((total::DECIMAL(38, 4) * 10000)::HUGEINT
               // nullif((cantidad::DECIMAL(38, 4) * 10000)::HUGEINT, 0))::BIGINT AS price
    FROM costed_lines GROUP BY nombre, fecha
)
SELECT nombre, cantidad, total, proveedor, fecha_ult_compra,
       ((total * 10000)::HUGEINT // nullif((cantidad * 10000)::HUGEINT, 0))::BIGINT AS promedio,
       price AS precio_ult_compra
FROM sums LEFT JOIN usual USING (nombre) LEFT JOIN prices USING (nombre, fecha_ult_compra)
