-- A trailing seven-day demand signal for every route, kept current as fares arrive.
WITH windowed AS (
    SELECT *, timezone('UTC', fetched_at)::DATE + unnest(range(7))::INT AS last_date FROM fares
)
SELECT origin, destination, last_date,
       avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 7) AS avg_t7,
       avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 30) AS avg_t30,
       (nullif(avg_t7, 0) - avg_t30) / nullif(avg_t30, 0) * 100 AS delta_pct,
       CASE WHEN round(delta_pct, 10) > 3 THEN 'Strong'
            WHEN round(delta_pct, 10) < -3 THEN 'Weak'
            WHEN delta_pct IS NOT NULL THEN 'Neutral' END AS demand
FROM windowed GROUP BY origin, destination, last_date
HAVING avg_t7 IS NOT NULL AND avg_t30 IS NOT NULL
