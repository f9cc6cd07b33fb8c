-- The searches that the newest run still has to make or retry after a stop.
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
), expected AS (
    SELECT DISTINCT (SELECT max(run_id) FROM responses) AS run_id, origin, destination,
           unnest([7, 30, 90]) AS days_ahead
    FROM routes
)
SELECT run_id, origin, destination, days_ahead, run_date + days_ahead AS departure_date,
       CASE WHEN count(request_id) > 0 THEN 'failed' ELSE 'not_requested' END AS reason,
       count(request_id) AS n_failed
FROM expected
ANTI JOIN kept USING (run_id, origin, destination, days_ahead)
LEFT JOIN requests USING (run_id, origin, destination, days_ahead)
LEFT JOIN runs USING (run_id)
WHERE run_id IS NOT NULL
GROUP BY run_id, origin, destination, days_ahead, run_date
