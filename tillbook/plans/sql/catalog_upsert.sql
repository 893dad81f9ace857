WITH stored AS ${stored_items},
listed AS ${paged_items},
unchanged AS (SELECT * FROM stored INTERSECT SELECT * FROM listed)
SELECT *, CASE WHEN id IN (SELECT id FROM unchanged) THEN 'same'
               WHEN id IN (SELECT id FROM stored) THEN 'updated'
               ELSE 'added' END AS change
FROM listed
UNION ALL
SELECT *, 'unlisted' FROM stored WHERE id NOT IN (SELECT id FROM listed)
