-- The history without offers that were listed or saved twice, with their copies counted.
WITH sets AS (
    SELECT min(id) AS id, count(*) AS n_copies, * EXCLUDE (id) FROM fares GROUP BY ALL
)
SELECT id, fetched_at, origin, destination, days_ahead, price_total, n_copies FROM sets
