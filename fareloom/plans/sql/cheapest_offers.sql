-- The three cheapest offers of each day, route and horizon.
WITH offers AS (
    SELECT origin, destination, days_ahead, timezone('UTC', fetched_at)::DATE AS fetch_date,
           min(id) AS id, airline, price_total, duration, stops
    FROM fares WHERE price_total > 0 GROUP BY ALL
)
SELECT origin, destination, days_ahead, fetch_date,
       row_number() OVER (
           PARTITION BY origin, destination, days_ahead, fetch_date ORDER BY price_total, id
       )::INT AS place,
       id, airline, price_total, duration, stops
FROM offers QUALIFY place <= 3
