-- The valid rows of the text dump as typed fares.
WITH valid_export AS (
    SELECT DISTINCT * FROM fare_export
    WHERE fetched_at SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
      AND year(TRY_CAST(fetched_at AS TIMESTAMP)) > 0
      AND departure_date SIMILAR TO '\d{4}-\d\d-\d\d' AND year(TRY_CAST(departure_date AS DATE)) > 0
      AND days_ahead SIMILAR TO '[0-9]{1,9}' AND origin <> '' AND destination <> ''
)
SELECT id, timezone('UTC', fetched_at::TIMESTAMP) AS fetched_at,
       fetched_at::TIMESTAMP::DATE AS fetch_date, origin, destination,
       departure_date::DATE AS departure_date, days_ahead::INT AS days_ahead, airline,
       CASE WHEN price_total SIMILAR TO '[0-9]+(\.[0-9]+)?' THEN price_total::DOUBLE END
           AS price_total,
       CASE WHEN price_base SIMILAR TO '[0-9]+(\.[0-9]+)?' THEN price_base::DOUBLE END
           AS price_base,
       currency, duration, CASE WHEN stops SIMILAR TO '[0-9]{1,9}' THEN stops::INT END AS stops,
       raw_offer
FROM valid_export
