-- The offers that no other offer of the day beats on both price and travel time.
WITH timed AS (
    SELECT id, origin, destination, departure_date,
           timezone('UTC', fetched_at)::DATE AS fetch_date, price_total,
           CASE WHEN duration SIMILAR TO '\d{1,4} hr( \d{1,4} min)?|\d{1,4} min|PT\d{1,4}H\d{1,4}M'
                THEN ('0' || regexp_extract(duration, '(\d+)( hr|H)', 1))::INT * 60
                   + ('0' || regexp_extract(duration, '(\d+)( min|M)', 1))::INT
           END AS duration_minutes
    FROM fares WHERE price_total > 0 AND duration_minutes IS NOT NULL
)
SELECT * FROM timed AS offer
WHERE NOT EXISTS (
    SELECT 1 FROM timed AS rival
    WHERE rival.origin = offer.origin AND rival.destination = offer.destination
      AND rival.departure_date = offer.departure_date AND rival.fetch_date = offer.fetch_date
      AND rival.price_total <= offer.price_total
      AND rival.duration_minutes <= offer.duration_minutes
      AND (rival.price_total < offer.price_total OR rival.duration_minutes < offer.duration_minutes
           OR rival.id < offer.id)
)
