WITH breaks AS (
       SELECT *, coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 90 MINUTE, true) AS new
       FROM workout_sets WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)),
     numbered AS (SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY user_id ORDER BY timestamp) AS n
                  FROM breaks)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       epoch_us(max(timestamp) - min(timestamp)) / 60e6 AS minutes, count(*) AS sets,
       count(DISTINCT machine_id) AS machines
FROM numbered GROUP BY user_id, n
