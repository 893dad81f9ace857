WITH stored AS (
    SELECT DISTINCT resource, id, CASE WHEN resource != 'items' THEN fetched_at END
    FROM ${page_elements} JOIN (SELECT response_id, fetched_at FROM api_pages) USING (response_id)
)
SELECT resource, count(id) AS row_count, count(DISTINCT id) AS documents, max(id) AS highest_id
FROM (VALUES ('invoices'), ('bills'), ('items')) AS resources(resource)
LEFT JOIN stored USING (resource)
GROUP BY resource
