-- How each route's demand signal changes when the history is repriced and freed of copies.
WITH audited AS (
    SELECT *, CASE WHEN json_valid(raw_offer) AND regexp_matches(raw_offer, '^\s*[{]')
                   THEN raw_offer::JSON END AS audit,
           CASE json_type(audit, 'price_raw')
               WHEN 'VARCHAR' THEN audit ->> 'price_raw' END AS price_raw
    FROM fares
), originals AS (
    SELECT id, price_total, timezone('UTC', fetched_at)::DATE AS fetch_date,
           TRY_CAST(regexp_replace(price_raw, '[^0-9.]', '', 'g') AS DOUBLE) AS amount,
           coalesce(
               nullif(regexp_extract(price_raw, '^[\t-\r\x{85}\p{Z}]*([A-Z]{3})', 1), ''),
               'USD'
           ) AS source_currency
    FROM audited
), closes AS (
    SELECT * FROM fx_quotes
    -- NaN is tested as text because Parquet statistics lead DuckDB to skip isnan().
    WHERE close > 0 AND close::VARCHAR NOT LIKE '%nan'
), changes AS (
    SELECT id, printf('%.2f', amount * if(source_currency = 'USD', 1, close))::DOUBLE AS new_price
    FROM originals
    ASOF LEFT JOIN closes ON source_currency || 'USD=X' = ticker AND fetch_date >= quote_date
    WHERE new_price IS NOT NULL AND new_price IS DISTINCT FROM price_total
), judged AS (
    SELECT origin, destination, days_ahead, new_price, price_total::DECIMAL(18, 2) AS raw_price,
           coalesce(new_price, price_total)::DECIMAL(18, 2) AS price,
           id = min(id) OVER (
               PARTITION BY fetched_at, origin, destination, departure_date, days_ahead, airline,
                            coalesce(new_price, price_total), coalesce(new_price, price_base),
                            currency, duration, stops, raw_offer
           ) AS kept
    FROM fares LEFT JOIN changes USING (id)
), means AS (
    SELECT origin, destination, count(*) FILTER (kept) AS n_kept,
           count(*) FILTER (NOT kept) AS n_removed, count(new_price) FILTER (kept) AS n_repriced,
           avg(price) FILTER (kept AND days_ahead = 7) AS avg_t7,
           avg(price) FILTER (kept AND days_ahead = 30) AS avg_t30,
           avg(raw_price) FILTER (days_ahead = 7) AS raw_t7,
           avg(raw_price) FILTER (days_ahead = 30) AS raw_t30
    FROM judged GROUP BY origin, destination
)
SELECT * EXCLUDE (raw_t7, raw_t30),
       (nullif(avg_t7, 0) - avg_t30) / nullif(avg_t30, 0) * 100 AS delta_pct,
       (nullif(raw_t7, 0) - raw_t30) / nullif(raw_t30, 0) * 100 AS raw_delta_pct
FROM means
