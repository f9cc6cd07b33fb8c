-- The days on which a route's fares moved to a lasting new level.
WITH prices AS (
    SELECT origin, destination, timezone('UTC', fetched_at)::DATE AS day,
           price_total / quantile_disc(price_total, 0.5) OVER series AS quotient
    FROM (FROM fares UNION ALL BY NAME FROM fare_archive)
    WHERE price_total > 0 AND days_ahead IN (7, 30, 90)
    WINDOW series AS (PARTITION BY origin, destination, days_ahead)
), levels AS (
    SELECT origin, destination, day, quantile_disc(quotient, 0.5) AS level FROM prices GROUP BY ALL
), sides AS (
    SELECT origin, destination, own.day,
           list(other.level ORDER BY other.day) FILTER (other.day < own.day) AS earlier,
           list(other.level ORDER BY other.day) FILTER (other.day >= own.day) AS later
    FROM levels own JOIN levels other USING (origin, destination)
    WHERE other.day - own.day BETWEEN -28 AND 27
    GROUP BY ALL HAVING len(earlier) >= 20 AND len(later) >= 20
), measured AS (
    SELECT origin, destination, day AS shift_date,
           list_sort(earlier)[(len(earlier) + 1) // 2] AS old,
           list_sort(later)[(len(later) + 1) // 2] AS new,
           list_sort(later[:7])[4] - list_sort(earlier[-7:])[4] AS at_once,
           list_sort(later[-7:])[4] - list_sort(earlier[:7])[4] AS end_to_end,
           flatten([[sign(b - a) FOR b IN later] FOR a IN earlier]) AS moves
    FROM sides
), scored AS (
    SELECT *, (new / old - 1) * 100 AS change_pct,
           len([move FOR move IN moves IF move = sign(new - old)]) / len(moves) AS score
    FROM measured
)
SELECT origin, destination, shift_date, if(change_pct > 0, 'up', 'down') AS direction, change_pct,
       score
FROM scored
WHERE abs(change_pct) >= 10 AND score >= 0.9
  AND at_once / (new - old) >= 0.5 AND end_to_end / (new - old) >= 0.5
QUALIFY shift_date = arg_min(shift_date, (-score, -abs(change_pct), shift_date)) OVER (
    PARTITION BY origin, destination ORDER BY shift_date
    RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 13 DAYS FOLLOWING
)
