-- Every fare with its observation day, route name and region.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
)
SELECT id, fetch_date, route, region, days_ahead, price_total FROM located
