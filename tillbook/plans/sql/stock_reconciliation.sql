WITH costed_lines AS ${purchases_incremental_load},
sold_lines AS ${sales_incremental_load},
readings AS (
    SELECT name AS nombre, try_cast(inventory['initialQuantityDate'] AS DATE) AS since,
           try_cast(inventory['initialQuantity'] AS DECIMAL(18, 4)) AS opening,
           try_cast(inventory['availableQuantity'] AS DECIMAL(18, 4)) AS stock
    FROM catalog_items
), tracked AS (
    SELECT nombre, min(since) AS fecha_inicial, sum(opening) AS opening, sum(stock) AS stock
    FROM readings WHERE COLUMNS(*) IS NOT NULL GROUP BY nombre
), moved AS (
    SELECT nombre, fecha_inicial, opening,
           (SELECT coalesce(sum(cantidad), 0) FROM costed_lines AS line
            WHERE line.nombre = tracked.nombre AND fecha >= fecha_inicial) AS bought,
           (SELECT coalesce(sum(cantidad), 0) FROM sold_lines AS line
            WHERE line.nombre = tracked.nombre AND fecha >= fecha_inicial) AS sold,
           stock
    FROM tracked
)
SELECT moved.*, stock - (opening + bought - sold) AS difference, promedio,
       difference * promedio AS difference_value
FROM moved LEFT JOIN ${costs} USING (nombre)
