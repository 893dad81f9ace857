WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY nombre ORDER BY fecha) AS step FROM ${stock_days}
), walk AS (
    SELECT DISTINCT nombre, NULL::DATE AS fecha, 0::DECIMAL(38, 4) AS stock,
           NULL::DOUBLE AS unit_cost, 0::BIGINT AS step
    FROM days
    UNION ALL
    SELECT days.nombre, days.fecha, greatest(stock + bought - sold, 0),
           CASE WHEN bought > 0 THEN (stock * coalesce(unit_cost, 0) + spent) / (stock + bought)
                ELSE unit_cost END,
           days.step
    FROM walk JOIN days ON days.nombre = walk.nombre AND days.step = walk.step + 1
)
SELECT nombre, fecha, stock, unit_cost FROM walk WHERE step > 0
