-- Return trips priced from one-way fares seen on the same day.
WITH lows AS (
    SELECT origin, destination, timezone('UTC', fetched_at)::DATE AS fetch_date, departure_date,
           min(price_total)::DECIMAL(18, 2) AS low
    FROM fares WHERE price_total > 0 AND origin <> destination GROUP BY ALL
)
SELECT there.origin, there.destination, there.fetch_date, there.departure_date,
       back.departure_date AS return_date,
       (back.departure_date - there.departure_date)::INT AS nights,
       there.low::DOUBLE AS outbound_price, back.low::DOUBLE AS return_price,
       (there.low + back.low)::DOUBLE AS total_price
FROM lows AS there JOIN lows AS back
  ON back.origin = there.destination AND back.destination = there.origin
 AND back.fetch_date = there.fetch_date AND back.departure_date > there.departure_date
