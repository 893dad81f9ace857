-- The passes of each recorded sync up to its first complete one, with the ids of their page answers.
WITH api_pages AS (SELECT * FROM sync_responses),
parsed AS ${responses},
counted AS (
    SELECT run_id, resource, pass_no,
           coalesce(arg_min(start, response_id) FILTER (kind = 'count' AND total IS NOT NULL),
                    arg_min(start, response_id) FILTER (kind = 'count')) AS first_offset,
           arg_min(total, response_id) FILTER (kind = 'count') AS size,
           arg_min(total, response_id) FILTER (kind = 'recount') AS later_size
    FROM parsed GROUP BY ALL HAVING first_offset IS NOT NULL
), asked AS (
    SELECT *, coalesce(total IS NOT NULL OR len(elements) >= least(30, size - start), false) AS answers
    FROM parsed JOIN counted USING (run_id, resource, pass_no)
    WHERE kind = 'count' OR kind = 'recount' AND size IS NOT NULL
       OR kind = 'page' AND start BETWEEN first_offset AND size - 1 AND (start - first_offset) % 30 = 0
), attempts AS (
    SELECT * FROM asked
    QUALIFY response_id <= coalesce(min(response_id) FILTER (answers) OVER (
        PARTITION BY run_id, resource, pass_no, kind, CASE WHEN kind = 'page' THEN start END
    ), response_id)
), passes AS (
    SELECT run_id, resource, pass_no, first_offset AS start, size AS total,
           CASE WHEN size IS NOT NULL THEN later_size END AS recount, count(*) AS responses,
           count(*) FILTER (status IS DISTINCT FROM 200) AS failed_requests,
           len(range(first_offset, size, 30)) - count(*) FILTER (kind = 'page' AND answers)
               AS missing_pages,
           list(response_id) FILTER (kind = 'page' AND answers) AS answer_ids
    FROM attempts GROUP BY run_id, resource, pass_no, first_offset, size, later_size
)
SELECT *, CASE WHEN total IS NULL THEN 'no_count' WHEN recount != total THEN 'shifted'
               WHEN missing_pages > 0 THEN 'missing_pages' WHEN recount IS NULL THEN 'no_recount'
               ELSE 'complete' END AS outcome
FROM passes
QUALIFY pass_no <= coalesce(
    min(pass_no) FILTER (outcome = 'complete') OVER (PARTITION BY run_id, resource), pass_no)
