-- Each series' long-run trend in dollars per day.
WITH daily AS (
    SELECT origin, destination, days_ahead, timezone('UTC', fetched_at)::DATE AS fetch_date,
           avg(price_total::DECIMAL(18, 2)) AS avg_price
    FROM fares WHERE price_total IS NOT NULL GROUP BY ALL
), points AS (
    SELECT *, fetch_date - min(fetch_date) OVER (PARTITION BY origin, destination, days_ahead) AS x
    FROM daily
)
SELECT origin, destination, days_ahead, min(fetch_date) AS first_date, count(*) AS n_days,
       regr_slope(avg_price, x) AS slope, regr_intercept(avg_price, x) AS intercept
FROM points GROUP BY ALL HAVING n_days >= 3
