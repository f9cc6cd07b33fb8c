-- Average fare per region and horizon on the latest observation day.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
)
SELECT fetch_date, region, days_ahead, 'T+' || days_ahead AS horizon,
       avg(price_total::DECIMAL(18, 2)) AS avg_price
FROM located WHERE fetch_date = (SELECT max(fetch_date) FROM located) GROUP BY ALL
