-- The chosen_items that have a dated line in costed_lines, with their costs.
SELECT nombre, cantidad_x, familia, fecha_inicial, proveedor, fecha_ult_compra, promedio,
       precio_ult_compra
FROM chosen_items JOIN ${costs} USING (nombre)
WHERE fecha_ult_compra IS NOT NULL
