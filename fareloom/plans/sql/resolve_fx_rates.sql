-- Each run's dollar rate per currency, and whether it is live or a fallback.
WITH fallbacks AS (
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
)
SELECT quoted_runs.run_id, source_currency AS currency, quote_date,
       coalesce(close, fallback) AS rate,
       CASE WHEN close IS NULL THEN 'fallback' ELSE 'live' END AS rate_source
FROM quoted_runs JOIN fallbacks ON true
LEFT JOIN live ON live.run_id = quoted_runs.run_id AND ticker = source_currency || 'USD=X'
UNION ALL
SELECT run_id, 'USD', quote_date, 1, 'fixed' FROM quoted_runs
