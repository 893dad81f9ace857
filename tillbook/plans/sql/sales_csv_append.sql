SELECT id, fecha, hora, nullif(nombre, '') AS nombre, precio, cantidad, total,
       nullif(cliente, '') AS cliente, totalFact, nullif(metodo, '') AS metodo,
       nullif(vendedor, '') AS vendedor
FROM sales_history
