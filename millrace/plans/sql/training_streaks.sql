WITH d AS (SELECT DISTINCT user_id, CAST(timestamp AS DATE) AS day FROM workout_sets WHERE user_id IS NOT NULL),
starts AS (SELECT d.user_id, d.day FROM d
           WHERE NOT EXISTS (SELECT 1 FROM d p WHERE p.user_id = d.user_id AND p.day = d.day - 1)),
runs AS (SELECT s.user_id, s.day AS start,
                (SELECT min(x.day) FROM starts x WHERE x.user_id = s.user_id AND x.day > s.day) AS next_start
         FROM starts s),
lens AS (SELECT r.user_id, r.start, count(*) AS len FROM runs r JOIN d
           ON d.user_id = r.user_id AND d.day >= r.start AND (r.next_start IS NULL OR d.day < r.next_start)
         GROUP BY r.user_id, r.start)
SELECT user_id, sum(len) AS training_days, CAST(max(len) AS INTEGER) AS longest_streak,
       min(start) FILTER (WHERE len = (SELECT max(l2.len) FROM lens l2 WHERE l2.user_id = lens.user_id)) AS streak_start
FROM lens GROUP BY user_id
