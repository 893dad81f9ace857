WITH families AS (
    SELECT nombre, familia FROM ${stored_items}
    QUALIFY row_number() OVER (PARTITION BY nombre ORDER BY id) = 1
), lines AS (
    SELECT *, date_trunc('month', fecha)::DATE AS month
    FROM sales_history LEFT JOIN families USING (nombre)
)
SELECT CASE grouping(familia, month) WHEN 0 THEN 'month' WHEN 1 THEN 'family'
                                     ELSE 'all' END AS level,
       familia, month, count(*) AS line_count, count(DISTINCT id) AS invoice_count,
       coalesce(sum(cantidad), 0) AS cantidad, coalesce(sum(total), 0) AS revenue
FROM lines GROUP BY ROLLUP (familia, month)
