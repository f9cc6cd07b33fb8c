-- Each route's fare compared with what its distance predicts.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
), points AS (
    SELECT origin, destination, days_ahead, distance_km,
           avg(price_total::DECIMAL(18, 2)) AS avg_price
    FROM located WHERE price_total > 0 AND distance_km > 0 GROUP BY ALL
), curves AS (
    SELECT days_ahead, regr_slope(ln(avg_price), ln(distance_km)) AS elasticity,
           regr_intercept(ln(avg_price), ln(distance_km)) AS intercept
    FROM points GROUP BY days_ahead HAVING count(DISTINCT distance_km) > 1
)
SELECT points.*, elasticity, exp(intercept + elasticity * ln(distance_km)) AS expected_price,
       avg_price / expected_price AS price_ratio
FROM points LEFT JOIN curves USING (days_ahead)
