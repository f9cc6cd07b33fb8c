-- Each route's estimated monthly revenue per available seat-kilometre.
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
)
SELECT origin, destination, month_start, avg_price, distance_km,
       CASE WHEN distance_km > 0 THEN avg_price / distance_km END AS yield_per_km,
       load_factor, yield_per_km * load_factor AS rask
FROM monthly LEFT JOIN load_factors USING (month_start)
