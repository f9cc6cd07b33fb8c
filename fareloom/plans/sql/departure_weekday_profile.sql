-- Which weekdays are dear or cheap to fly on, per route and horizon.
WITH series AS (
    SELECT origin, destination, days_ahead, avg(price_total::DECIMAL(18, 2)) AS usual
    FROM fares GROUP BY ALL
)
SELECT origin, destination, days_ahead, isodow(departure_date)::INT AS weekday,
       count(*) AS n_prices, avg(price_total::DECIMAL(18, 2)) AS avg_price,
       100 * avg_price / nullif(usual, 0) AS price_index
FROM fares JOIN series USING (origin, destination, days_ahead)
WHERE price_total IS NOT NULL GROUP BY origin, destination, days_ahead, weekday, usual
