-- How often each horizon had the lowest fare for a route's departures.
WITH lows AS (
    SELECT origin, destination, days_ahead, departure_date, min(price_total)::DECIMAL(18, 2) AS low
    FROM fares WHERE price_total > 0 AND days_ahead IN (7, 30, 90) GROUP BY ALL
), compared AS (
    SELECT *, min(low) OVER departure AS best,
           row_number() OVER (departure ORDER BY low, days_ahead) AS place
    FROM lows WINDOW departure AS (PARTITION BY origin, destination, departure_date)
    QUALIFY count(*) OVER departure = 3
)
SELECT origin, destination, days_ahead, count(*) AS n_departures,
       count(*) FILTER (place = 1) AS n_wins, avg(low) AS avg_low, avg(low - best) AS avg_overpay
FROM compared GROUP BY ALL
