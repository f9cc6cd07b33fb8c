-- The watch list's fares at the base horizon, in the region that comes first by name.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
)
SELECT id, fetched_at, route, region, departure_date, airline, price_total
FROM located SEMI JOIN key_routes USING (origin, destination)
WHERE days_ahead = 30 AND region = (SELECT min(region) FROM routes)
