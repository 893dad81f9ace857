WITH by_id AS (
    SELECT id, ((coalesce(sum(total), 0) * 10000)::HUGEINT
                // nullif((sum(cantidad) * 10000)::HUGEINT, 0))::BIGINT AS cost_by_id
    FROM purchase_history GROUP BY id
)
SELECT id, nombre, cantidad_x, promedio AS cost_by_name, cost_by_id,
       (cantidad_x * (promedio - cost_by_id))::DECIMAL(38, 4) AS stock_misvalued_by
FROM ${stored_items} JOIN by_id USING (id) LEFT JOIN ${history_costs} USING (nombre)
WHERE cost_by_id IS NOT NULL AND promedio IS DISTINCT FROM cost_by_id
