-- Requests, errors and use of the fallback mode per hour.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
       count(*) AS n_total, count(*) FILTER (status = 'success') AS n_success,
       count(*) FILTER (status = 'error') AS n_error,
       count(*) FILTER (status = 'success' AND message = 'mode=fallback') AS n_fallback,
       coalesce(sum(n_records), 0)::BIGINT AS n_saved, n_error / count(*) AS error_rate
FROM fetch_log GROUP BY hour_start
