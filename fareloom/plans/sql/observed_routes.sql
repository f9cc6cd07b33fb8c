-- The routes with data under each choice of region, and the four selected by default.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
), entries AS (
    SELECT 'All regions' AS region_choice, route FROM located
    UNION
    SELECT region, route FROM located WHERE region IN (SELECT region FROM routes)
)
SELECT *, row_number() OVER (PARTITION BY region_choice ORDER BY route)::INT AS place,
       place <= 4 AS is_default
FROM entries
