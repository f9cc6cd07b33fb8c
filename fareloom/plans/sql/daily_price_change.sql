-- Each series' change in average fare since its previous observation.
WITH daily AS (
    SELECT origin, destination, days_ahead, timezone('UTC', fetched_at)::DATE AS fetch_date,
           avg(price_total::DECIMAL(18, 2)) AS avg_price
    FROM fares WHERE price_total IS NOT NULL GROUP BY ALL
)
SELECT *, lag(fetch_date) OVER series AS previous_date, lag(avg_price) OVER series AS previous_avg,
       (avg_price - previous_avg) / nullif(previous_avg, 0) * 100 AS change_pct
FROM daily WINDOW series AS (PARTITION BY origin, destination, days_ahead ORDER BY fetch_date)
