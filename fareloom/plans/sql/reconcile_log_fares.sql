-- Where the log and the fares table disagree.
WITH saved AS (
    SELECT timezone('UTC', fetched_at)::DATE AS fetch_date, origin || '-' || destination AS route,
           days_ahead, count(*) AS n
    FROM fares GROUP BY ALL
), logged AS (
    SELECT timezone('UTC', fetched_at)::DATE AS fetch_date, route, days_ahead, sum(n_records) AS n
    FROM fetch_log WHERE status = 'success' GROUP BY ALL
)
SELECT fetch_date, route, days_ahead,
       coalesce(logged.n, 0)::BIGINT AS n_logged, coalesce(saved.n, 0) AS n_stored,
       CASE WHEN n_logged = 0 THEN 'unlogged' WHEN n_stored = 0 THEN 'lost'
            WHEN n_stored > n_logged THEN 'surplus' ELSE 'short' END AS finding
FROM saved FULL JOIN logged USING (fetch_date, route, days_ahead) WHERE n_logged <> n_stored
