SELECT *, false AS is_new FROM ${stored_items}
UNION ALL
SELECT *, true FROM ${paged_items} WHERE id NOT IN (SELECT id FROM catalog_items)
