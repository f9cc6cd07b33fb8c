-- Each fare's JSON audit copy and duration text as typed columns.
WITH audited AS (
    SELECT *, CASE WHEN json_valid(raw_offer) AND regexp_matches(raw_offer, '^\s*[{]')
                   THEN raw_offer::JSON END AS audit,
           CASE json_type(audit, 'price_raw')
               WHEN 'VARCHAR' THEN audit ->> 'price_raw' END AS price_raw
    FROM fares
)
SELECT id, audit IS NOT NULL AS readable, price_raw,
       CASE WHEN json_type(audit, 'price_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN nullif((audit ->> 'price_usd')::DOUBLE, 'NaN'::DOUBLE) END AS price_usd,
       CASE WHEN json_type(audit, 'is_best') = 'BOOLEAN'
            THEN (audit ->> 'is_best')::BOOLEAN END AS is_best,
       (epoch(try_strptime(
           regexp_extract(audit ->> 'departure', '^(1[0-2]|0?[1-9]):[0-5][0-9] [AP]M'), '%I:%M %p'
       )::TIME) / 60)::INT AS departure_minute,
       CASE WHEN duration SIMILAR TO '\d{1,4} hr( \d{1,4} min)?|\d{1,4} min|PT\d{1,4}H\d{1,4}M'
            THEN ('0' || regexp_extract(duration, '(\d+)( hr|H)', 1))::INT * 60
               + ('0' || regexp_extract(duration, '(\d+)( min|M)', 1))::INT
       END AS duration_minutes
FROM audited
