WITH breaks AS (
       SELECT *, coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 90 MINUTE, true) AS new
       FROM workout_sets WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)),
     numbered AS (SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY user_id ORDER BY timestamp) AS n
                  FROM breaks),
     visits AS (SELECT user_id, min(timestamp) AS first, max(timestamp) AS last FROM numbered GROUP BY user_id, n),
     days AS (SELECT home_site, user_id, first, last, CAST(unnest(range(date_trunc('day', first), last + INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS DATE) AS day
              FROM visits JOIN members USING (user_id) WHERE home_site IS NOT NULL),
     moments AS (SELECT DISTINCT home_site, day, greatest(first, CAST(day AS TIMESTAMP)) AS moment FROM days),
     busy AS (SELECT m.home_site, m.day, m.moment, count(DISTINCT user_id) AS there
              FROM moments m JOIN days d ON m.home_site = d.home_site AND m.day = d.day AND m.moment BETWEEN d.first AND d.last
              GROUP BY ALL),
     peaks AS (SELECT * FROM busy QUALIFY row_number() OVER (PARTITION BY home_site, day ORDER BY there DESC, moment) = 1)
SELECT home_site, day, count(DISTINCT user_id) AS members, any_value(there) AS peak_members, any_value(moment) AS peak_at
FROM days JOIN peaks USING (home_site, day) GROUP BY home_site, day
