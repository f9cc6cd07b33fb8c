-- How much of each region's monthly average rests on prices in each currency.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), audited AS (
    SELECT *, CASE WHEN json_valid(raw_offer) AND regexp_matches(raw_offer, '^\s*[{]')
                   THEN raw_offer::JSON END AS audit,
           CASE json_type(audit, 'price_raw')
               WHEN 'VARCHAR' THEN audit ->> 'price_raw' END AS price_raw
    FROM fares
), sourced AS (
    SELECT coalesce(region, 'Unknown') AS region,
           date_trunc('month', timezone('UTC', fetched_at))::DATE AS month_start,
           CASE WHEN price_raw IS NULL THEN 'unknown' ELSE
               coalesce(
                   nullif(regexp_extract(price_raw, '^[\t-\r\x{85}\p{Z}]*([A-Z]{3})', 1), ''),
                   'USD'
               )
           END AS source_currency,
           count(*) AS n_prices, sum(price_total::DECIMAL(18, 2)) AS total
    FROM audited LEFT JOIN listed USING (origin, destination)
    WHERE price_total IS NOT NULL GROUP BY ALL
)
SELECT region, month_start, source_currency, n_prices, total / n_prices AS avg_price,
       total / nullif(sum(total) OVER (PARTITION BY region, month_start), 0) AS value_share
FROM sourced
