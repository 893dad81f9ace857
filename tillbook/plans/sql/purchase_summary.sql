SELECT * EXCLUDE (precio_ult_compra) FROM ${history_costs}
