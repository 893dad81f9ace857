-- Each listing's first readable count.
SELECT run_id, resource, start, total FROM ${responses}
WHERE total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, resource ORDER BY response_id) = 1
