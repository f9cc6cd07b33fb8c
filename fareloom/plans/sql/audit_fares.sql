-- Per observation day, the stored fares that break what the reports assume.
WITH listed AS (
    SELECT * FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY origin, destination)
), faults AS (
    SELECT timezone('UTC', fetched_at)::DATE AS fetch_date,
           price_total IS NULL AS no_price,
           price_total IS NOT DISTINCT FROM 0 AS zero_price,
           price_base IS DISTINCT FROM price_total AS base_differs,
           currency IS DISTINCT FROM 'USD' AS not_usd,
           coalesce(airline, '') = '' AS no_airline,
           days_ahead NOT IN (7, 30, 90) AS odd_horizon,
           departure_date <> fetch_date + days_ahead AS date_mismatch,
           route_ord IS NULL AS unlisted
    FROM fares LEFT JOIN listed USING (origin, destination)
)
SELECT fetch_date, count(*) AS n_rows,
       count(*) FILTER (no_price) AS n_no_price,
       count(*) FILTER (zero_price) AS n_zero_price,
       count(*) FILTER (base_differs) AS n_base_differs,
       count(*) FILTER (not_usd) AS n_not_usd,
       count(*) FILTER (no_airline) AS n_no_airline,
       count(*) FILTER (odd_horizon) AS n_odd_horizon,
       count(*) FILTER (date_mismatch) AS n_date_mismatch,
       count(*) FILTER (unlisted) AS n_unlisted,
       count(*) FILTER (NOT (no_price OR zero_price OR base_differs OR not_usd OR no_airline
                             OR odd_horizon OR date_mismatch OR unlisted)) AS n_clean
FROM faults GROUP BY fetch_date
