-- The history as read back after loading it into a new table stored by day.
SELECT *, timezone('UTC', fetched_at)::DATE AS fetch_date FROM fares
