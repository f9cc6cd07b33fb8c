-- The holes in each daily series, telling failed requests from days never searched.
WITH seen AS (
    SELECT DISTINCT origin, destination, days_ahead, timezone('UTC', fetched_at)::DATE AS seen_on
    FROM fares
), gaps AS (
    SELECT origin, destination, days_ahead, seen_on + 1 AS gap_start,
           lead(seen_on) OVER series - 1 AS gap_end
    FROM seen WINDOW series AS (PARTITION BY origin, destination, days_ahead ORDER BY seen_on)
)
SELECT *, (gap_end - gap_start + 1)::INT AS n_days,
       (SELECT count(*) FROM fetch_log
        WHERE status = 'error' AND route = origin || '-' || destination
          AND fetch_log.days_ahead = gaps.days_ahead
          AND timezone('UTC', fetched_at)::DATE BETWEEN gap_start AND gap_end) AS n_errors
FROM gaps WHERE gap_end >= gap_start
