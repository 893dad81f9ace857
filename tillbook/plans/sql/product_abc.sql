WITH ranked AS (
    SELECT *, row_number() OVER best AS place, sum(revenue) OVER best AS cumulative_revenue
    FROM (SELECT nombre, sum(total) AS revenue FROM sales_history
          WHERE nombre IS NOT NULL GROUP BY nombre HAVING revenue > 0)
    WINDOW best AS (ORDER BY revenue DESC, nombre)
)
SELECT *, CASE WHEN 100 * (cumulative_revenue - revenue) < 80 * sum(revenue) OVER () THEN 'A'
               WHEN 100 * (cumulative_revenue - revenue) < 95 * sum(revenue) OVER () THEN 'B'
               ELSE 'C' END AS abc_class
FROM ranked
