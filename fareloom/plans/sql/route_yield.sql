-- Each route's average fare per kilometre.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
)
SELECT origin, destination, region, count(price_total) AS n_prices,
       avg(price_total::DECIMAL(18, 2)) AS avg_price, distance_km,
       CASE WHEN distance_km > 0 THEN avg_price / distance_km END AS yield_per_km
FROM located GROUP BY origin, destination, region, distance_km
