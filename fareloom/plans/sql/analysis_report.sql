-- A one-table digest of the five sections that the analysis job writes.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), located AS (
    SELECT fares.*, timezone('UTC', fetched_at)::DATE AS fetch_date,
           origin || '→' || destination AS route, coalesce(region, 'Unknown') AS region, distance_km
    FROM fares LEFT JOIN listed USING (origin, destination)
), sections AS (
    SELECT 'overview' AS section, 'all' AS item, count(*) AS n_rows,
           count(DISTINCT (origin, destination)) AS n_routes, count(DISTINCT fetch_date) AS n_days
    FROM located
    UNION ALL BY NAME
    SELECT 'route' AS section, route AS item,
           round_even(avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 7), 0) AS avg_t7,
           round_even(avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 30), 0) AS avg_t30,
           round_even(avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 90), 0) AS avg_t90
    FROM located GROUP BY route HAVING count(price_total) > 0
    UNION ALL BY NAME
    SELECT 'region' AS section, region AS item,
           round_even(avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 7), 0) AS avg_t7,
           round_even(avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 30), 0) AS avg_t30,
           round_even(avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 90), 0) AS avg_t90,
           count(*) AS n_rows, count(DISTINCT (origin, destination)) AS n_routes
    FROM located GROUP BY region
    UNION ALL BY NAME
    SELECT 'trend' AS section, route || ' ' || fetch_date AS item,
           round_even(avg(price_total::DECIMAL(18, 2)), 0) AS avg_t30
    FROM located SEMI JOIN key_routes USING (origin, destination)
    WHERE days_ahead = 30 GROUP BY route, fetch_date
    UNION ALL BY NAME
    SELECT 'log' AS section, id::VARCHAR AS item, n_records AS n_rows
    FROM (SELECT * FROM fetch_log ORDER BY id DESC LIMIT 20)
)
SELECT section, item, avg_t7, avg_t30, avg_t90, n_rows, n_routes, n_days FROM sections
