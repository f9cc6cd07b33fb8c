-- Which mode supplied each request's fares and how many, or that all modes failed.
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
), saved AS (
    SELECT request_id, fetch_mode, count(*) AS n FROM kept GROUP BY ALL
)
SELECT request_id, fetched_at, origin || '-' || destination AS route, days_ahead,
       CASE WHEN n > 0 THEN 'success' ELSE 'error' END AS status, coalesce(n, 0)::INT AS n_records,
       coalesce('mode=' || fetch_mode, 'All modes failed') AS message
FROM requests LEFT JOIN saved USING (request_id)
