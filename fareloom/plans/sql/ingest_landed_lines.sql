-- Old and new rows per route and horizon, after taking the JSON lines into a copied store.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{]')
                   THEN payload::JSON END AS body
    FROM landed_lines
), valid_lines AS (
    SELECT line_id, body,
           TRY_CAST(body ->> 'request_id' AS BIGINT) AS request_id,
           TRY_CAST(body ->> 'run_id' AS BIGINT) AS run_id,
           TRY_CAST(body ->> 'fetched_at' AS TIMESTAMP) AS fetched_at,
           TRY_CAST(body ->> 'departure_date' AS DATE) AS departure_date,
           TRY_CAST(body ->> 'days_ahead' AS INT) AS days_ahead
    FROM documents
    WHERE request_id IS NOT NULL AND run_id IS NOT NULL AND days_ahead IS NOT NULL
      AND json_type(body, ['request_id', 'run_id', 'days_ahead']) <@ ['BIGINT', 'UBIGINT']
      AND json_type(body, 'origin') = 'VARCHAR' AND json_type(body, 'destination') = 'VARCHAR'
      AND year(fetched_at) > 0 AND year(departure_date) > 0
      AND (body ->> 'fetched_at')
          SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
      AND (body ->> 'departure_date') SIMILAR TO '\d{4}-\d\d-\d\d'
      AND coalesce(json_type(body, 'attempts'), 'NULL') IN ('ARRAY', 'NULL')
      AND json_type(body, '$.attempts[*]') <@ ['OBJECT', 'NULL']
      AND json_type(body, '$.attempts[*].fetch_mode') <@ ['VARCHAR', 'NULL']
      AND json_type(body, '$.attempts[*].flights') <@ ['ARRAY', 'NULL']
      AND json_type(body, '$.attempts[*].flights[*]') <@ ['OBJECT', 'NULL']
      AND json_type(body, '$.attempts[*].flights[*].name') <@ ['VARCHAR', 'NULL']
      AND json_type(body, '$.attempts[*].flights[*].price') <@ ['VARCHAR', 'NULL']
      AND json_type(body, '$.attempts[*].flights[*].departure') <@ ['VARCHAR', 'NULL']
      AND json_type(body, '$.attempts[*].flights[*].arrival') <@ ['VARCHAR', 'NULL']
      AND json_type(body, '$.attempts[*].flights[*].duration') <@ ['VARCHAR', 'NULL']
      AND json_type(body, '$.attempts[*].flights[*].stops') <@ ['VARCHAR', 'NULL']
      AND json_type(body, '$.attempts[*].flights[*].is_best') <@ ['BOOLEAN', 'NULL']
), requests AS (
    SELECT (body ->> 'origin') || '-' || (body ->> 'destination') AS route, days_ahead, request_id,
           json_transform(
               body -> 'attempts', '[{"fetch_mode": "VARCHAR", "flights": [{"price": "VARCHAR"}]}]'
           ) AS attempts
    FROM valid_lines QUALIFY line_id = min(line_id) OVER (PARTITION BY request_id)
), attempts AS (
    SELECT request_id, unnest(attempts) AS attempt, generate_subscripts(attempts, 1) AS attempt_pos
    FROM requests
), flights AS (
    SELECT request_id, attempt_pos, attempt.fetch_mode, unnest(attempt.flights[1:10]) AS flight
    FROM attempts WHERE attempt.fetch_mode IN ('local', 'fallback')
), saved AS (
    SELECT request_id, count(*) AS n FROM flights
    WHERE TRY_CAST(regexp_replace(flight.price, '[^0-9.]', '', 'g') AS DOUBLE) IS NOT NULL
    GROUP BY request_id, attempt_pos, fetch_mode
    QUALIFY rank() OVER (PARTITION BY request_id ORDER BY fetch_mode <> 'local', attempt_pos) = 1
), counted AS (
    SELECT route, days_ahead, coalesce(n, 0) AS fares, 1 AS logged, n IS NULL AS failed, true AS added
    FROM requests LEFT JOIN saved USING (request_id)
    UNION ALL SELECT origin || '-' || destination, days_ahead, 1, 0, false, false FROM fares
    UNION ALL SELECT route, days_ahead, 0, 1, status = 'error', false FROM fetch_log
)
SELECT route, days_ahead, sum(fares)::BIGINT AS n_fares, sum(fares * added::INT)::BIGINT AS n_new_fares,
       sum(logged)::BIGINT AS n_logged, count(*) FILTER (added) AS n_new_logged,
       count(*) FILTER (failed) AS n_errors
FROM counted GROUP BY ALL
