SELECT origin, id, fecha, hora, nombre, precio, cantidad, total, cliente, totalFact, metodo,
       vendedor, proveedor, bill_id, line_no
FROM (SELECT 'sale' AS origin, * FROM sales_history
      UNION ALL BY NAME
      SELECT 'purchase' AS origin, * FROM purchase_history)
