-- The periods during which each route's demand stayed strong, weak or neutral.
WITH classed AS (
    SELECT origin, destination, timezone('UTC', fetched_at)::DATE AS fetch_date,
           avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 7) AS avg_t7,
           avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 30) AS avg_t30,
           (nullif(avg_t7, 0) - avg_t30) / nullif(avg_t30, 0) * 100 AS delta_pct,
           CASE WHEN round(delta_pct, 10) > 3 THEN 'Strong'
                WHEN round(delta_pct, 10) < -3 THEN 'Weak'
                WHEN delta_pct IS NOT NULL THEN 'Neutral' END AS demand
    FROM fares GROUP BY origin, destination, fetch_date
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY origin, destination ORDER BY fetch_date)
            - row_number() OVER (PARTITION BY origin, destination, demand ORDER BY fetch_date)
              AS island
    FROM classed WHERE demand IS NOT NULL
)
SELECT origin, destination, min(fetch_date) AS first_date, max(fetch_date) AS last_date, demand,
       count(*) AS n_days,
       lead(demand) OVER (PARTITION BY origin, destination ORDER BY min(fetch_date)) AS next_demand
FROM islands GROUP BY origin, destination, demand, island
