-- What a nonstop flight costs over the cheapest connection of the same search.
WITH searches AS (
    SELECT origin, destination, days_ahead, fetched_at,
           min(price_total) FILTER (stops = 0) AS nonstop,
           min(price_total) FILTER (stops > 0) AS connecting
    FROM fares WHERE price_total > 0 GROUP BY ALL
)
SELECT origin, destination, days_ahead, count(*) AS n_requests,
       avg(nonstop::DECIMAL(18, 2)) AS avg_nonstop,
       avg(connecting::DECIMAL(18, 2)) AS avg_connecting,
       avg_nonstop / avg_connecting AS price_ratio
FROM searches WHERE nonstop IS NOT NULL AND connecting IS NOT NULL
GROUP BY origin, destination, days_ahead
