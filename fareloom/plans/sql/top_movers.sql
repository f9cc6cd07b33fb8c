-- The five routes per region whose 30-day fares rose, and fell, most in the latest week.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
), aged AS (
    SELECT *, max(fetch_date) OVER () - fetch_date AS age FROM located
), changes AS (
    SELECT region, origin, destination,
           avg(price_total::DECIMAL(18, 2)) FILTER (age BETWEEN 7 AND 13) AS avg_before,
           avg(price_total::DECIMAL(18, 2)) FILTER (age < 7) AS avg_now,
           (avg_now - avg_before) / nullif(avg_before, 0) * 100 AS change_pct,
           CASE WHEN change_pct > 0 THEN 'up' ELSE 'down' END AS direction
    FROM aged WHERE days_ahead = 30 GROUP BY region, origin, destination
)
SELECT region, direction,
       row_number() OVER (
           PARTITION BY region, direction
           ORDER BY round(abs(change_pct), 10) DESC, origin, destination
       )::INT AS place,
       origin, destination, avg_before, avg_now, change_pct
FROM changes WHERE change_pct <> 0 QUALIFY place <= 5
