SELECT familia, count(*) AS item_count, count(cantidad_x * promedio) AS valued_items,
       coalesce(sum(cantidad_x) FILTER (promedio IS NOT NULL), 0) AS stock,
       coalesce(sum(cantidad_x * promedio), 0) AS stock_value
FROM ${stored_items} LEFT JOIN ${history_costs} USING (nombre)
GROUP BY familia
