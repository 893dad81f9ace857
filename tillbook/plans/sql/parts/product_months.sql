-- Quantity and revenue per product and month.
SELECT nombre, date_trunc('month', fecha)::DATE AS month, coalesce(sum(cantidad), 0) AS cantidad,
       coalesce(sum(total), 0) AS revenue
FROM sales_history WHERE nombre IS NOT NULL AND fecha IS NOT NULL
GROUP BY ALL
