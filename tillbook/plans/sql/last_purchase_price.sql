SELECT nombre, precio_ult_compra FROM ${history_costs} WHERE fecha_ult_compra IS NOT NULL
