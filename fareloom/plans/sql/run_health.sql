-- Each run's errors, use of the fallback mode and length.
WITH starts AS (
    SELECT started_at, max(run_id) AS run_id FROM runs GROUP BY started_at
)
SELECT run_id, started_at, max(fetched_at) AS last_logged_at, count(*) AS n_requests,
       count(*) FILTER (status = 'error') AS n_error,
       count(*) FILTER (status = 'success' AND message = 'mode=fallback') AS n_fallback,
       coalesce(sum(n_records), 0)::BIGINT AS n_saved, n_error / count(*) AS error_rate
FROM fetch_log ASOF JOIN starts ON fetched_at >= started_at GROUP BY run_id, started_at
