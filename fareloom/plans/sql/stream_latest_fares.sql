-- The board of the newest prices of every route and horizon.
SELECT origin, destination, days_ahead, fetched_at, count(*) AS n_offers,
       min(price_total) AS min_price, avg(price_total::DECIMAL(18, 2)) AS avg_price,
       first(id ORDER BY price_total, id) FILTER (price_total IS NOT NULL) AS cheapest_id
FROM fares GROUP BY origin, destination, days_ahead, fetched_at
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY origin, destination, days_ahead)
