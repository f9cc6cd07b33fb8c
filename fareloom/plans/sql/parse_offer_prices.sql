-- Currency and amount of each capped offer, or why its price text is rejected.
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
)
SELECT request_id, attempt_pos, offer_pos, flight.price AS price,
       CASE WHEN price IS NOT NULL THEN
           coalesce(nullif(regexp_extract(price, '^[\t-\r\x{85}\p{Z}]*([A-Z]{3})', 1), ''), 'USD')
       END AS source_currency,
       NOT regexp_matches(price, '^[\t-\r\x{85}\p{Z}]*([A-Z]{3}|[$])') AS currency_assumed,
       TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) AS amount,
       CASE WHEN price IS NULL THEN 'missing'
            WHEN amount IS NULL THEN 'unparseable' END AS reject_reason
FROM flights WHERE offer_pos < 10
