-- The kept offers in their stored form, priced as when no exchange quotes can be reached.
WITH requests AS (
    SELECT DISTINCT ON (request_id) * FROM responses
), attempts AS (
    SELECT * EXCLUDE (attempts), unnest(attempts) AS attempt,
           (generate_subscripts(attempts, 1) - 1)::INT AS attempt_pos
    FROM requests
), flights AS (
    SELECT * EXCLUDE (attempt), attempt.fetch_mode, unnest(attempt.flights) AS flight,
           (generate_subscripts(attempt.flights, 1) - 1)::INT AS offer_pos
    FROM attempts
), usable AS (
    SELECT *, TRY_CAST(regexp_replace(flight.price, '[^0-9.]', '', 'g') AS DOUBLE) AS amount
    FROM flights WHERE offer_pos < 10 AND amount IS NOT NULL
), kept AS (
    SELECT * FROM usable WHERE fetch_mode IN ('local', 'fallback')
    QUALIFY rank() OVER (PARTITION BY request_id ORDER BY fetch_mode <> 'local', attempt_pos) = 1
), coded AS (
    SELECT *,
           coalesce(
               nullif(regexp_extract(flight.price, '^[\t-\r\x{85}\p{Z}]*([A-Z]{3})', 1), ''),
               'USD'
           ) AS source_currency
    FROM kept
), fallbacks AS (
    SELECT * FROM (VALUES ('TRY', 0.0274::DOUBLE), ('EUR', 1.08), ('GBP', 1.27))
        AS listed(source_currency, fallback)
)
SELECT request_id, offer_pos, coalesce(flight.name, '') AS airline,
       printf('%.2f', amount * coalesce(fallback, 1))::DOUBLE AS price_total,
       price_total AS price_base, 'USD' AS currency, coalesce(flight.duration, '') AS duration,
       CASE WHEN flight.stops IS NULL THEN 0
            WHEN flight.stops SIMILAR TO '[0-9]{1,9}' THEN TRY_CAST(flight.stops AS INT)
       END AS stops,
       json_object(
           'name', airline, 'price_raw', flight.price, 'price_usd', price_total,
           'departure', coalesce(flight.departure, ''), 'arrival', coalesce(flight.arrival, ''),
           'duration', duration, 'stops', stops, 'is_best', coalesce(flight.is_best, false)
       )::VARCHAR AS raw_offer
FROM coded LEFT JOIN fallbacks USING (source_currency)
