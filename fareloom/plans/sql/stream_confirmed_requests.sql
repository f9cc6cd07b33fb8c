-- The searches in the fare stream whose success has appeared in the log stream.
WITH searches AS (
    SELECT origin, destination, days_ahead, fetched_at, count(*) AS n_fares FROM fares GROUP BY ALL
)
SELECT searches.*, min(fetch_log.fetched_at) AS confirmed_at
FROM searches JOIN fetch_log
  ON route = origin || '-' || destination AND fetch_log.days_ahead = searches.days_ahead
 AND epoch_us(fetch_log.fetched_at) - epoch_us(searches.fetched_at) BETWEEN 0 AND 120e6
WHERE status = 'success' GROUP BY ALL
