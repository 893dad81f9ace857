SELECT * FROM ${item_catalog}
UNION ALL
SELECT nombre, 0, 'SERVICIOS', DATE '2023-01-02', proveedor, NULL, 0, NULL FROM service_products
