SELECT sales.*, promedio, sales.cantidad * promedio AS cost, revenue - cost AS margin
FROM ${product_months} AS sales LEFT JOIN ${history_costs} USING (nombre)
