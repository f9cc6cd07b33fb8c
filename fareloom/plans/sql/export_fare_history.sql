-- The history with regions, as read back from a CSV export.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
)
SELECT id, fetched_at, origin, destination, region, departure_date, days_ahead, airline,
       price_total, price_base, currency, duration, stops, raw_offer
FROM located
