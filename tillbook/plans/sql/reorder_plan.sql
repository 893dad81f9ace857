WITH cheapest AS (
    SELECT nombre, proveedor,
           ((sum(total) * 10000)::HUGEINT // (sum(cantidad) * 10000)::HUGEINT)::BIGINT AS promedio
    FROM purchase_history
    WHERE proveedor IS NOT NULL AND cantidad > 0 AND total > 0
      AND fecha BETWEEN DATE '2024-12-31' - 364 AND DATE '2024-12-31'
    GROUP BY nombre, proveedor
    QUALIFY row_number() OVER (PARTITION BY nombre ORDER BY promedio, proveedor) = 1
)
SELECT nombre, stock, sold_90d,
       ceil((30 * sold_90d - 90 * greatest(stock, 0)) / 90)::BIGINT AS order_quantity, proveedor,
       order_quantity * promedio AS expected_cost
FROM ${stock_cover} LEFT JOIN cheapest USING (nombre)
WHERE order_quantity > 0
