SELECT * FROM sales_history
ORDER BY id, line_no, fecha NULLS FIRST, hora NULLS FIRST, nombre NULLS FIRST, precio NULLS FIRST,
         cantidad NULLS FIRST, total NULLS FIRST, cliente NULLS FIRST, totalFact NULLS FIRST,
         metodo NULLS FIRST, vendedor NULLS FIRST
LIMIT 5
