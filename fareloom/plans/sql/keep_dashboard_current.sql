-- The dashboard's key figures, refreshed after each increment of a growing store.
WITH regions AS (
    SELECT origin, destination, arg_max(region, route_ord) AS region FROM routes GROUP BY ALL
), placed AS (
    SELECT fares.*, unnest(['network', 'region', 'route']) AS level,
           unnest(['all', coalesce(region, 'Unknown'), origin || '→' || destination]) AS item
    FROM fares LEFT JOIN regions USING (origin, destination)
)
SELECT level, item, count(*) AS n_rows, count(DISTINCT (origin, destination)) AS n_routes,
       count(DISTINCT timezone('UTC', fetched_at)::DATE) AS n_days, max(fetched_at) AS last_fetch,
       avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 7) AS avg_t7,
       avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 30) AS avg_t30,
       avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 90) AS avg_t90
FROM placed GROUP BY level, item
