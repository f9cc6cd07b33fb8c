-- The daily summary table after being refreshed from the history in growing increments.
SELECT timezone('UTC', fetched_at)::DATE AS fetch_date, origin, destination, days_ahead,
       count(*) AS n_rows, count(price_total) AS n_prices,
       coalesce(sum(price_total::DECIMAL(18, 2)), 0)::DOUBLE AS sum_price,
       min(price_total) AS min_price, max(price_total) AS max_price
FROM fares GROUP BY ALL
