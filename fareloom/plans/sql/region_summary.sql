-- Fares per horizon, demand delta and observed routes of every configured region.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
)
SELECT region,
       avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 7) AS avg_t7,
       min(price_total) FILTER (days_ahead = 7) AS min_t7,
       avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 30) AS avg_t30,
       min(price_total) FILTER (days_ahead = 30) AS min_t30,
       avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 90) AS avg_t90,
       min(price_total) FILTER (days_ahead = 90) AS min_t90,
       (nullif(avg_t7, 0) - avg_t30) / nullif(avg_t30, 0) * 100 AS delta_pct,
       count(DISTINCT route) AS n_routes
FROM (SELECT DISTINCT region FROM routes) LEFT JOIN located USING (region) GROUP BY region
