-- The route table that results from applying the route list in batches.
SELECT origin, destination, label, region, distance_km,
       min(route_ord) OVER route AS first_ord, route_ord AS last_ord
FROM routes WINDOW route AS (PARTITION BY origin, destination)
QUALIFY route_ord = max(route_ord) OVER route
