-- The prices that change when the history is converted anew from the quote history.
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
)
SELECT id, source_currency, CASE source_currency WHEN 'USD' THEN 1 ELSE close END AS rate,
       price_total AS old_price, printf('%.2f', amount * rate)::DOUBLE AS new_price
FROM originals
ASOF LEFT JOIN closes ON source_currency || 'USD=X' = ticker AND fetch_date >= quote_date
WHERE new_price IS NOT NULL AND new_price IS DISTINCT FROM old_price
