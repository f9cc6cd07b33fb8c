-- How much history there is: fares, routes and observation days.
SELECT count(*) AS n_records, count(DISTINCT (origin, destination)) AS n_routes,
       count(DISTINCT timezone('UTC', fetched_at)::DATE) AS n_days
FROM fares
