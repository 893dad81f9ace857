SELECT * FROM (
    SELECT 'invoices' AS resource, row_number() OVER (ORDER BY id) - 1 AS position, id
    FROM (SELECT DISTINCT id FROM invoices)
    UNION ALL
    SELECT 'bills', row_number() OVER (ORDER BY date NULLS LAST, id) - 1, id FROM ${latest_bills}
    UNION ALL
    SELECT 'items', row_number() OVER (ORDER BY id) - 1, id FROM catalog_items
)
WHERE position BETWEEN 30 AND 59
