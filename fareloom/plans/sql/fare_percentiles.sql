-- The exact spread of fares on every route and horizon.
WITH series AS (
    SELECT origin, destination, days_ahead, count(*) AS n_prices,
           list(price_total ORDER BY price_total) AS prices
    FROM fares WHERE price_total IS NOT NULL GROUP BY ALL
)
SELECT origin, destination, days_ahead, n_prices,
       prices[(10 * n_prices + 99) // 100] AS p10,
       prices[(25 * n_prices + 99) // 100] AS p25,
       prices[(50 * n_prices + 99) // 100] AS p50,
       prices[(75 * n_prices + 99) // 100] AS p75,
       prices[(90 * n_prices + 99) // 100] AS p90
FROM series
