-- Routes and horizons that failed several times in a row, and whether they have recovered.
WITH marked AS (
    SELECT *, count(*) FILTER (status <> 'error') OVER series AS n_good,
           lead(id) OVER series IS NULL AS is_last
    FROM fetch_log WINDOW series AS (PARTITION BY route, days_ahead ORDER BY id)
)
SELECT route, days_ahead, min(id) AS first_id, max(id) AS last_id, count(*) AS n_errors,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at, bool_or(is_last) AS ongoing
FROM marked WHERE status = 'error' GROUP BY route, days_ahead, n_good HAVING n_errors >= 2
