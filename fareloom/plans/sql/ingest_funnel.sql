-- Where each run's landed offers are lost on their way to becoming fares.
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
), fates AS (
    SELECT request_id,
           CASE WHEN coalesce(flights.fetch_mode, '') NOT IN ('local', 'fallback') THEN 'other_mode'
                WHEN offer_pos >= 10 THEN 'over_cap'
                WHEN flights.flight.price IS NULL THEN 'missing'
                WHEN usable.amount IS NULL THEN 'unparseable'
                WHEN kept.amount IS NULL THEN 'superseded'
                ELSE 'saved' END AS fate
    FROM flights
    LEFT JOIN usable USING (request_id, attempt_pos, offer_pos)
    LEFT JOIN kept USING (request_id, attempt_pos, offer_pos)
)
SELECT run_id, count(fate) AS n_offers,
       count(*) FILTER (fate = 'other_mode') AS n_other_mode,
       count(*) FILTER (fate = 'over_cap') AS n_over_cap,
       count(*) FILTER (fate = 'missing') AS n_missing,
       count(*) FILTER (fate = 'unparseable') AS n_unparseable,
       count(*) FILTER (fate = 'superseded') AS n_superseded,
       count(*) FILTER (fate = 'saved') AS n_saved
FROM requests LEFT JOIN fates USING (request_id) GROUP BY run_id
