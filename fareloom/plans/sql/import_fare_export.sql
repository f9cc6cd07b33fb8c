-- Stored and imported fares per day and horizon, after merging the dump into a copy.
WITH valid_export AS (
    SELECT DISTINCT * FROM fare_export
    WHERE fetched_at SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
      AND year(TRY_CAST(fetched_at AS TIMESTAMP)) > 0
      AND departure_date SIMILAR TO '\d{4}-\d\d-\d\d' AND year(TRY_CAST(departure_date AS DATE)) > 0
      AND days_ahead SIMILAR TO '[0-9]{1,9}' AND origin <> '' AND destination <> ''
), merged AS (
    SELECT timezone('UTC', fetched_at)::DATE AS fetch_date, days_ahead, price_total,
           false AS imported
    FROM fares
    UNION ALL
    SELECT fetched_at::TIMESTAMP::DATE, days_ahead::INT,
           CASE WHEN price_total SIMILAR TO '[0-9]+(\.[0-9]+)?' THEN price_total::DOUBLE END, true
    FROM valid_export ANTI JOIN fares USING (id)
)
SELECT fetch_date, days_ahead, count(*) FILTER (NOT imported) AS n_stored,
       count(*) FILTER (imported) AS n_imported, count(price_total) AS n_prices,
       coalesce(sum(price_total), 0) AS sum_price
FROM merged GROUP BY ALL
