-- Each route's errors grouped into incidents, so a failure over days is reported once.
WITH errors AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER in_time AS pause
    FROM fetch_log WHERE status = 'error' WINDOW in_time AS (PARTITION BY route ORDER BY fetched_at)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 36 * 3600e6) OVER in_time AS incident
    FROM errors WINDOW in_time AS (PARTITION BY route ORDER BY fetched_at)
)
SELECT route, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS n_errors
FROM numbered GROUP BY route, incident
