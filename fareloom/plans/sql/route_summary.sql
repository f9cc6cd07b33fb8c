-- Each route's average fare per horizon, with the change from 30 to 7 days out.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
)
SELECT region, origin, destination,
       round_even(avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 7), 0) AS avg_t7,
       round_even(avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 30), 0) AS avg_t30,
       round_even(avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 90), 0) AS avg_t90,
       round_even((avg_t7 - avg_t30) / nullif(avg_t30, 0) * 100 * 10, 0) / 10 AS delta_pct
FROM located GROUP BY region, origin, destination HAVING count(price_total) > 0
ORDER BY region, origin, destination
