WITH landed AS ${responses},
plans AS (
    SELECT run_id, resource, count(p.start) AS planned_pages,
           count(p.start) FILTER (answered IS NULL) AS missing_pages,
           min(p.start) FILTER (answered IS NULL) AS first_missing
    FROM (SELECT run_id, resource FROM ${collection_sizes})
    LEFT JOIN ${page_plan} AS p USING (run_id, resource)
    LEFT JOIN (SELECT DISTINCT run_id, resource, start, true AS answered
               FROM landed WHERE len(elements) > 0) USING (run_id, resource, start)
    GROUP BY run_id, resource
)
SELECT *, CASE WHEN missing_pages = 0 THEN 'complete'
               WHEN missing_pages > 0 THEN 'incomplete'
               ELSE 'no_count' END AS outcome
FROM (SELECT run_id, resource, count(*) AS responses,
             count(*) FILTER (status IS DISTINCT FROM 200) AS failed_requests
      FROM api_pages GROUP BY ALL)
LEFT JOIN plans USING (run_id, resource)
