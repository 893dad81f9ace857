WITH lines AS (SELECT * FROM ${priced_purchases} WHERE cantidad > 0 AND total > 0),
medians AS (
    SELECT nombre, list(unit_cost ORDER BY unit_cost)[(count(*) + 1) // 2] AS median_cost
    FROM lines GROUP BY nombre HAVING count(*) >= 5
)
SELECT bill_id, line_no, fecha, nombre, proveedor, unit_cost, median_cost
FROM lines JOIN medians USING (nombre)
WHERE unit_cost > 3 * median_cost OR median_cost > 3 * unit_cost
