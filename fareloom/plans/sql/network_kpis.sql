-- The headline figures: last fetch, coverage, average fares and the demand signal.
SELECT max(fetched_at) AS last_fetch, count(DISTINCT origin || '→' || destination) AS n_routes,
       count(DISTINCT timezone('UTC', fetched_at)::DATE) AS n_days,
       avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 7) AS avg_t7,
       avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 30) AS avg_t30,
       avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 90) AS avg_t90,
       CASE WHEN avg_t30 = 0 THEN 0 ELSE (avg_t7 - avg_t30) / avg_t30 * 100 END AS delta_pct,
       CASE WHEN round(delta_pct, 10) > 3 THEN 'Strong'
            WHEN round(delta_pct, 10) < -3 THEN 'Weak'
            ELSE 'Neutral' END AS demand
FROM fares
