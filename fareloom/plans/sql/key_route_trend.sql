-- Daily average and lowest 30-day fare of each route on the watch list.
SELECT key_ord, origin, destination, name, timezone('UTC', fetched_at)::DATE AS fetch_date,
       round_even(avg(price_total::DECIMAL(18, 2)), 0) AS avg_price,
       round_even(min(price_total), 0) AS min_price
FROM fares JOIN key_routes USING (origin, destination)
WHERE days_ahead = 30 GROUP BY key_ord, origin, destination, name, fetch_date
ORDER BY key_ord, fetch_date
