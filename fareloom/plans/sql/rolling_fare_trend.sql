-- An unbroken daily series with the last known average and a seven-day moving average.
WITH daily AS (
    SELECT origin, destination, days_ahead, timezone('UTC', fetched_at)::DATE AS fetch_date,
           count(*) AS n, sum(price_total::DECIMAL(18, 2)) AS total
    FROM fares WHERE price_total IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT origin, destination, days_ahead,
           unnest(generate_series(min(fetch_date), max(fetch_date), INTERVAL 1 DAY))::DATE
               AS fetch_date
    FROM daily GROUP BY origin, destination, days_ahead
)
SELECT calendar.*, coalesce(n, 0) AS n_prices,
       last_value(total / n IGNORE NULLS) OVER series AS last_avg,
       sum(total) OVER (series ROWS 6 PRECEDING) / sum(n) OVER (series ROWS 6 PRECEDING) AS avg_7d
FROM calendar LEFT JOIN daily USING (origin, destination, days_ahead, fetch_date)
WINDOW series AS (PARTITION BY origin, destination, days_ahead ORDER BY fetch_date)
