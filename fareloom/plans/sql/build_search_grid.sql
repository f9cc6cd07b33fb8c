-- The searches that each run must make: every listed route at every horizon.
SELECT run_id, route_ord, days_ahead, origin, destination, label,
       run_date + days_ahead AS departure_date,
       dense_rank() OVER (ORDER BY run_id) * 1000000000000 + 2
           + row_number() OVER (PARTITION BY run_id ORDER BY route_ord, days_ahead) AS request_id
FROM runs, routes, (VALUES (7), (30), (90)) AS horizons(days_ahead)
