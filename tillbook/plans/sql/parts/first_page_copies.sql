-- The first copy of each document in the pages.
SELECT * FROM ${page_elements}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY resource, id ORDER BY response_id, position) = 1
