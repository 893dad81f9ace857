WITH visits AS (
    SELECT cliente, fecha,
           date_trunc('month', min(fecha) OVER (PARTITION BY cliente))::DATE AS cohort
    FROM sales_history WHERE cliente IS NOT NULL AND fecha IS NOT NULL
)
SELECT cohort, date_diff('month', cohort, fecha)::INT AS months_since,
       count(DISTINCT cliente) AS active_clients, cohort_size,
       active_clients / cohort_size AS retention
FROM visits JOIN (SELECT cohort, count(DISTINCT cliente) AS cohort_size FROM visits GROUP BY cohort)
    USING (cohort)
GROUP BY cohort, months_since, cohort_size
