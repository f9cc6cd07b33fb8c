-- How each airline stands against its rivals on a route.
WITH offers AS (
    SELECT *, lower(trim(regexp_replace(airline, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ')) AS name,
           count(*) OVER (PARTITION BY origin, destination) AS n_on_route,
           min(price_total) OVER (PARTITION BY origin, destination, days_ahead, fetched_at) AS low
    FROM fares WHERE price_total > 0
)
SELECT origin, destination, coalesce(nullif(name, ''), 'unknown') AS carrier, count(*) AS n_offers,
       count(*) / max(n_on_route) AS offer_share, avg(price_total::DECIMAL(18, 2)) AS avg_price,
       count(DISTINCT (days_ahead, fetched_at)) AS n_requests,
       count(DISTINCT (days_ahead, fetched_at)) FILTER (price_total = low) AS n_cheapest
FROM offers GROUP BY ALL
