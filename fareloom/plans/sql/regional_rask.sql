-- Monthly yield and revenue per available seat-kilometre of each region and the network.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
), monthly AS (
    SELECT origin, destination, region, distance_km,
           date_trunc('month', fetch_date)::DATE AS month_start,
           avg(price_total::DECIMAL(18, 2)) AS avg_price
    FROM located GROUP BY ALL
), levels AS (
    SELECT 'region' AS level, * FROM monthly
    UNION ALL
    SELECT 'network', * REPLACE ('all' AS region) FROM monthly
)
SELECT level, region, month_start, count(*) AS n_routes,
       sum(avg_price) / sum(distance_km) AS yield_per_km, yield_per_km * max(load_factor) AS rask
FROM levels LEFT JOIN load_factors USING (month_start)
WHERE avg_price IS NOT NULL AND distance_km > 0 GROUP BY level, region, month_start
