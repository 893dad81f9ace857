-- The attributes of each item in the catalog table.
SELECT id, name AS nombre,
       CASE WHEN cardinality(inventory) != 1
            THEN try_cast(inventory['availableQuantity'] AS DECIMAL(18, 4)) END AS cantidad_x,
       customFields[2].value AS familia,
       CASE WHEN cardinality(inventory) != 1
            THEN try_cast(inventory['initialQuantityDate'] AS DATE) END AS fecha_inicial
FROM catalog_items
