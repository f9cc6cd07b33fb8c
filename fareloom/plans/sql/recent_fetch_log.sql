-- The 20 most recent request outcomes.
SELECT * FROM fetch_log
ORDER BY id DESC LIMIT 20
