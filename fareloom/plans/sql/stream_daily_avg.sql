-- The daily average fare of every route and horizon, kept current as fares arrive.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
)
SELECT fetch_date, region, route, days_ahead, count(price_total) AS n_prices,
       coalesce(sum(price_total::DECIMAL(18, 2)), 0)::DOUBLE AS sum_price,
       avg(price_total::DECIMAL(18, 2)) AS avg_price
FROM located GROUP BY ALL
