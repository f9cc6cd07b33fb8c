-- Days on which two tickets through a third airport undercut a route's lowest fare.
WITH lows AS (
    SELECT origin, destination, timezone('UTC', fetched_at)::DATE AS fetch_date, departure_date,
           min(price_total)::DECIMAL(18, 2) AS low
    FROM fares WHERE price_total > 0 AND origin <> destination GROUP BY ALL
), splits AS (
    SELECT a.origin, b.destination, fetch_date, departure_date, b.origin AS via,
           a.low + b.low AS total
    FROM lows AS a JOIN lows AS b USING (fetch_date, departure_date) WHERE a.destination = b.origin
)
SELECT origin, destination, fetch_date, departure_date, via, low::DOUBLE AS direct_price,
       total::DOUBLE AS split_price, (low - total)::DOUBLE AS saving
FROM lows JOIN splits USING (origin, destination, fetch_date, departure_date)
WHERE total < low
QUALIFY row_number() OVER (
    PARTITION BY origin, destination, fetch_date, departure_date ORDER BY total, via
) = 1
