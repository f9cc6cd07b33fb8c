-- The price panels that a dashboard refresh writes, as one table.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
), dated AS (
    SELECT *, max(fetch_date) OVER () AS last_date FROM located
), charted AS (
    SELECT * FROM dated WHERE days_ahead IN (7, 30, 90)
), configured AS (
    SELECT * FROM charted WHERE region IN (SELECT region FROM routes)
), panels AS (
    SELECT 'network' AS panel, 'all' AS item, last_date AS fetch_date, days_ahead, price_total
    FROM charted
    UNION ALL SELECT 'region', region, last_date, days_ahead, price_total FROM configured
    UNION ALL SELECT 'route', route, last_date, days_ahead, price_total FROM configured
    UNION ALL SELECT 'region_day', region, fetch_date, days_ahead, price_total FROM charted
    UNION ALL SELECT 'route_day', route, fetch_date, days_ahead, price_total FROM charted
    UNION ALL SELECT 'latest', region, fetch_date, days_ahead, price_total FROM dated
    WHERE fetch_date = last_date
)
SELECT panel, item, fetch_date, days_ahead, count(price_total) AS n_prices,
       avg(price_total::DECIMAL(18, 2)) AS avg_price, min(price_total) AS min_price
FROM panels GROUP BY ALL
