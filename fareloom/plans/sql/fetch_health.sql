-- Successes and errors among the 100 most recent requests.
SELECT count(*) AS n_total, count(*) FILTER (status = 'success') AS n_success,
       count(*) FILTER (status = 'error') AS n_error
FROM (SELECT * FROM fetch_log ORDER BY id DESC LIMIT 100)
