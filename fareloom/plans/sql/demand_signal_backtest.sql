-- How often each route's demand signal foretold what its 30-day fares then really did.
WITH prices AS (
    SELECT origin, destination, timezone('UTC', fetched_at)::DATE AS day, departure_date,
           days_ahead, sum((price_total * 100)::HUGEINT) AS cents, count(price_total) AS n
    FROM (FROM fares UNION ALL BY NAME FROM fare_archive)
    GROUP BY ALL
), bases AS (
    FROM prices WHERE days_ahead = 30 AND cents > 0
), near AS (
    SELECT origin, destination, day, sum(cents) AS near_cents, sum(n) AS near_n
    FROM prices WHERE days_ahead = 7 GROUP BY ALL
), later AS (
    SELECT origin, destination, bases.day, departure_date,
           sum(prices.cents) AS later_cents, sum(prices.n) AS later_n
    FROM bases JOIN prices USING (origin, destination, departure_date)
    WHERE prices.days_ahead = 7 AND prices.day > bases.day GROUP BY ALL
), cases AS (
    SELECT origin, destination, (later_cents / later_n) / (cents / n) AS later_ratio,
           CASE WHEN 100 * near_cents * n > 103 * cents * near_n THEN 'Strong'
                WHEN 100 * near_cents * n < 97 * cents * near_n THEN 'Weak'
                ELSE 'Neutral' END AS signal,
           CASE WHEN 100 * later_cents * n > 103 * cents * later_n THEN 'Strong'
                WHEN 100 * later_cents * n < 97 * cents * later_n THEN 'Weak'
                ELSE 'Neutral' END AS outcome
    FROM bases
    JOIN near USING (origin, destination, day)
    JOIN later USING (origin, destination, day, departure_date)
    WHERE near_cents > 0 AND later_cents > 0
)
SELECT origin, destination, signal, count(*) AS n_cases,
       count(*) FILTER (outcome = 'Strong') AS n_strong,
       count(*) FILTER (outcome = 'Neutral') AS n_neutral,
       count(*) FILTER (outcome = 'Weak') AS n_weak,
       count(*) FILTER (outcome = signal) / count(*) AS hit_rate,
       avg(later_ratio) AS avg_later_ratio
FROM cases GROUP BY origin, destination, signal
