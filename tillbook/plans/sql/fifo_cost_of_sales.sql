WITH days AS ${stock_days},
lots AS (
    SELECT nombre, bought, spent::DOUBLE / bought AS unit_cost,
           sum(bought) OVER (PARTITION BY nombre ORDER BY fecha) AS lot_end
    FROM days WHERE bought > 0
), months AS (
    SELECT *, sum(sold) OVER (PARTITION BY nombre ORDER BY month) AS month_end
    FROM (SELECT nombre, date_trunc('month', fecha)::DATE AS month, sum(sold) AS sold
          FROM days WHERE sold > 0 GROUP BY ALL)
), drawn AS (
    SELECT nombre, month, unit_cost,
           least(lot_end, month_end) - greatest(lot_end - bought, month_end - sold) AS quantity
    FROM months JOIN lots USING (nombre) WHERE quantity > 0
)
SELECT nombre, month, sold, coalesce(sum(quantity), 0) AS covered,
       coalesce(sum(quantity * unit_cost), 0) AS cost
FROM months LEFT JOIN drawn USING (nombre, month) GROUP BY ALL
