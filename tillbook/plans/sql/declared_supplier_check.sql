SELECT id, name AS nombre,
       [field.value FOR field IN customFields IF field.id = '7'][1] AS declared_supplier,
       proveedor, declared_supplier = proveedor AS agrees
FROM catalog_items LEFT JOIN ${history_costs} AS costs ON costs.nombre = name
