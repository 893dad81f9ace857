WITH RECURSIVE links AS (
    SELECT * FROM (SELECT id, nombre FROM purchase_history UNION SELECT id, name FROM catalog_items)
    WHERE id IS NOT NULL AND nombre IS NOT NULL
), reached AS (
    SELECT nombre, id FROM links
    UNION
    SELECT reached.nombre, far.id
    FROM reached JOIN links AS near USING (id) JOIN links AS far ON far.nombre = near.nombre
)
SELECT nombre, min(id) AS group_id, count(*) AS item_count,
       count(*) OVER (PARTITION BY min(id)) AS name_count
FROM reached GROUP BY nombre
