-- Each route's demand signal after collecting the responses into a copy of the history.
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
), coded AS (
    SELECT *,
           coalesce(
               nullif(regexp_extract(flight.price, '^[\t-\r\x{85}\p{Z}]*([A-Z]{3})', 1), ''),
               'USD'
           ) AS source_currency
    FROM kept
), fallbacks AS (
    SELECT * FROM (VALUES ('TRY', 0.0274::DOUBLE), ('EUR', 1.08), ('GBP', 1.27))
        AS listed(source_currency, fallback)
), quoted_runs AS (
    SELECT run_id,
           (SELECT max(quote_date) FROM fx_quotes WHERE quote_date <= run_date) AS quote_date
    FROM runs
), live AS (
    SELECT run_id, ticker, close
    FROM quoted_runs JOIN fx_quotes USING (quote_date)
    -- NaN is tested as text because Parquet statistics lead DuckDB to skip isnan().
    WHERE close > 0 AND close::VARCHAR NOT LIKE '%nan'
), converted AS (
    SELECT coded.*, coalesce(close, fallback, 1) AS rate,
           printf('%.2f', amount * rate)::DOUBLE AS price_usd
    FROM coded LEFT JOIN fallbacks USING (source_currency)
    LEFT JOIN live ON live.run_id = coded.run_id AND ticker = fallbacks.source_currency || 'USD=X'
), history AS (
    SELECT origin, destination, days_ahead, price_total, false AS is_new FROM fares
    UNION ALL
    SELECT origin, destination, days_ahead, price_usd, true FROM converted
)
SELECT origin, destination, count(*) FILTER (is_new) AS n_new, count(*) AS n_total,
       avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 7) AS avg_t7,
       avg(price_total::DECIMAL(18, 2)) FILTER (days_ahead = 30) AS avg_t30,
       (nullif(avg_t7, 0) - avg_t30) / nullif(avg_t30, 0) * 100 AS delta_pct
FROM history GROUP BY origin, destination
