-- The configured regions from weakest to strongest demand close to departure.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
), regions AS (
    SELECT region,
           avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 7) AS avg_t7,
           avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 30) AS avg_t30,
           coalesce((nullif(avg_t7, 0) - avg_t30) / nullif(avg_t30, 0) * 100, 0) AS delta_pct
    FROM (SELECT DISTINCT region FROM routes) LEFT JOIN located USING (region) GROUP BY region
)
SELECT row_number() OVER (ORDER BY delta_pct, region)::INT AS place, region, delta_pct,
       CASE WHEN round(delta_pct, 10) > 3 THEN 'Strong'
            WHEN round(delta_pct, 10) < -3 THEN 'Weak'
            ELSE 'Neutral' END AS demand
FROM regions
