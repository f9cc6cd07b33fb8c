-- The offers that ingest looks at: the first ten of every attempt.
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
SELECT request_id, attempt_pos, offer_pos, fetch_mode, flight.price
FROM flights WHERE offer_pos < 10
