-- The log as read back, with defaults filled in, after loading it into a new table.
SELECT * REPLACE (coalesce(n_records, 0) AS n_records, coalesce(message, '') AS message),
       timezone('UTC', fetched_at)::DATE AS fetch_date
FROM fetch_log
