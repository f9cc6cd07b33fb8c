-- Average, lowest and highest fare in whole dollars per route and horizon.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
)
SELECT region, origin, destination, days_ahead,
       round_even(avg(price_total::DECIMAL(18, 2)), 0) AS avg_price,
       round_even(min(price_total), 0) AS min_price, round_even(max(price_total), 0) AS max_price,
       count(price_total) AS n
FROM located GROUP BY region, origin, destination, days_ahead
