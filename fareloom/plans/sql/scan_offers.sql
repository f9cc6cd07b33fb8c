-- Every offer in the landed JSON lines, with its request, mode and position.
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
), attempts AS (
    SELECT *, unnest(body -> '$.attempts[*]') AS attempt,
           (generate_subscripts(json_extract(body, '$.attempts[*]'), 1) - 1)::INT AS attempt_pos
    FROM valid_lines
), flights AS (
    SELECT *, unnest(attempt -> '$.flights[*]') AS flight,
           (generate_subscripts(json_extract(attempt, '$.flights[*]'), 1) - 1)::INT AS offer_pos
    FROM attempts
)
SELECT line_id, attempt_pos, offer_pos, request_id, run_id,
       timezone('UTC', fetched_at) AS fetched_at,
       body ->> 'origin' AS origin, body ->> 'destination' AS destination,
       departure_date, days_ahead, attempt ->> 'fetch_mode' AS fetch_mode,
       flight ->> 'name' AS name, flight ->> 'price' AS price,
       flight ->> 'departure' AS departure, flight ->> 'arrival' AS arrival,
       flight ->> 'duration' AS duration, flight ->> 'stops' AS stops,
       (flight ->> 'is_best')::BOOLEAN AS is_best
FROM flights
