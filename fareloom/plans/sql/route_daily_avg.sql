-- The daily average 30-day fare of every listed route.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
)
SELECT fetch_date, route, region, avg(price_total::DECIMAL(18, 2)) AS avg_price
FROM located SEMI JOIN routes USING (origin, destination)
WHERE days_ahead = 30 GROUP BY ALL
