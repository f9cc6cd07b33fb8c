-- The fares of the same departure 90, 30 and 7 days out, with a like-for-like demand class.
SELECT origin, destination, departure_date,
       avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 90) AS avg_t90,
       avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 30) AS avg_t30,
       avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 7) AS avg_t7,
       (nullif(avg_t7, 0) - avg_t30) / nullif(avg_t30, 0) * 100 AS delta_pct,
       CASE WHEN round(delta_pct, 10) > 3 THEN 'Strong'
            WHEN round(delta_pct, 10) < -3 THEN 'Weak'
            WHEN delta_pct IS NOT NULL THEN 'Neutral' END AS demand
FROM fares WHERE days_ahead IN (7, 30, 90) AND price_total IS NOT NULL
GROUP BY origin, destination, departure_date HAVING count(DISTINCT days_ahead) >= 2
