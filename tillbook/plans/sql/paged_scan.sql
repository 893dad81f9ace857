SELECT run_id, resource, start, position, id
FROM ${page_elements} SEMI JOIN ${page_plan} USING (run_id, resource, start)
WHERE response_id IN (SELECT min(response_id) FROM ${responses}
                      WHERE elements IS NOT NULL GROUP BY run_id, resource, start)
