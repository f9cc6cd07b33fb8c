-- Which routes are current, stale, never seen or not configured.
WITH observed AS (
    SELECT origin, destination, max(fetched_at) AS last_fetch,
           count(DISTINCT timezone('UTC', fetched_at)::DATE) AS n,
           max(timezone('UTC', fetched_at)::DATE) AS last_date
    FROM fares GROUP BY ALL
), listed AS (
    SELECT DISTINCT origin, destination, true AS is_listed FROM routes
)
SELECT origin, destination, last_fetch, coalesce(n, 0) AS n_days,
       (max(last_date) OVER () - last_date)::INT AS days_behind,
       CASE WHEN is_listed IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'never_seen'
            WHEN days_behind = 0 THEN 'current' ELSE 'stale' END AS state
FROM observed FULL JOIN listed USING (origin, destination)
