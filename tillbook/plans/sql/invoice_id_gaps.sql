WITH gaps AS (
    SELECT lag(id) OVER (ORDER BY id) + 1 AS first_missing, id - 1 AS last_missing
    FROM (SELECT DISTINCT id FROM sales_history)
    QUALIFY first_missing <= last_missing
)
SELECT first_missing, last_missing, last_missing - first_missing + 1 AS missing_count,
       count(DISTINCT id) AS recoverable
FROM gaps LEFT JOIN invoices ON id BETWEEN first_missing AND last_missing
GROUP BY ALL
