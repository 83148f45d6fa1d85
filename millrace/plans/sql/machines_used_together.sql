WITH used AS (SELECT DISTINCT user_id, CAST(timestamp AS DATE) AS day, machine_id FROM workout_sets
              WHERE user_id IS NOT NULL),
     total AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, day FROM used)),
     single AS (SELECT machine_id, count(*) AS n FROM used GROUP BY 1)
SELECT a.machine_id AS machine_a, b.machine_id AS machine_b, count(*) AS days_together,
       count(*) / any_value(total.n) AS support,
       count(*) * any_value(total.n) / (any_value(x.n) * any_value(y.n)) AS lift
FROM used a JOIN used b ON a.user_id = b.user_id AND a.day = b.day AND a.machine_id < b.machine_id
JOIN single x ON x.machine_id = a.machine_id JOIN single y ON y.machine_id = b.machine_id, total
GROUP BY 1, 2
