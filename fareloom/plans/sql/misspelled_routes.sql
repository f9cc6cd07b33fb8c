-- Fares that miss their listed route only because a code is padded or in lower case.
WITH listed AS (
    SELECT *, upper(regexp_replace(origin, '[\t-\r\x{85}\p{Z}]', '', 'g')) AS plain_origin,
           upper(regexp_replace(destination, '[\t-\r\x{85}\p{Z}]', '', 'g')) AS plain_destination
    FROM routes
    QUALIFY route_ord = max(route_ord) OVER (PARTITION BY plain_origin, plain_destination)
), unlisted AS (
    SELECT * FROM fares ANTI JOIN routes USING (origin, destination)
)
SELECT unlisted.origin, unlisted.destination,
       listed.origin AS listed_origin, listed.destination AS listed_destination, region,
       count(*) AS n_fares, max(fetched_at) AS last_fetch
FROM unlisted JOIN listed
  ON plain_origin = upper(regexp_replace(unlisted.origin, '[\t-\r\x{85}\p{Z}]', '', 'g'))
 AND plain_destination = upper(regexp_replace(unlisted.destination, '[\t-\r\x{85}\p{Z}]', '', 'g'))
GROUP BY ALL
