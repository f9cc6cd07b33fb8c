-- Per day, the fares that a correction in place reprices and the copies that it removes.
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
), repriced AS (
    SELECT fares.* EXCLUDE (id) REPLACE (
               coalesce(new_price, price_total) AS price_total,
               coalesce(new_price, price_base) AS price_base
           ),
           timezone('UTC', fetched_at)::DATE AS fetch_date
    FROM fares LEFT JOIN changes USING (id)
), kept AS (
    SELECT fetch_date, count(*) AS n_kept FROM (SELECT DISTINCT * FROM repriced) GROUP BY ALL
), days AS (
    SELECT fetch_date, count(*) AS n_fares, count(new_price) AS n_repriced
    FROM originals LEFT JOIN changes USING (id) GROUP BY ALL
)
SELECT days.*, n_fares - n_kept AS n_removed FROM days JOIN kept USING (fetch_date)
