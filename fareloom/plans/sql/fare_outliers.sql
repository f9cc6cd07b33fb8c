-- Prices far from their route's usual level, such as misread or unconverted amounts.
WITH medians AS (
    SELECT origin, destination, days_ahead,
           list(price_total ORDER BY price_total)[(count(*) + 1) // 2] AS median_price
    FROM fares WHERE price_total > 0 GROUP BY ALL
)
SELECT id, origin, destination, days_ahead, price_total, median_price,
       CASE WHEN price_total::DECIMAL(18, 2) > 5 * median_price::DECIMAL(18, 2) THEN 'high'
            WHEN 5 * price_total::DECIMAL(18, 2) < median_price::DECIMAL(18, 2) THEN 'low'
       END AS direction
FROM fares JOIN medians USING (origin, destination, days_ahead) WHERE direction IS NOT NULL
