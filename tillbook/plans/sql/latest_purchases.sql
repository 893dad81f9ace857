SELECT * FROM purchase_history
WHERE nombre IS NOT NULL
QUALIFY fecha = max(fecha) OVER (PARTITION BY nombre)
