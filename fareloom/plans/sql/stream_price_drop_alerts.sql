-- Fares that arrived at least 20 percent below the recent low of their route and horizon.
SELECT id, fetched_at, origin, destination, days_ahead, price_total,
       min(price_total) OVER recent AS recent_low
FROM fares WHERE price_total > 0
WINDOW recent AS (
    PARTITION BY origin, destination, days_ahead ORDER BY id
    ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 20
    AND price_total::DECIMAL(18, 2) * 5 <= recent_low::DECIMAL(18, 2) * 4
