WITH s AS (SELECT user_id, machine_id, CAST(date_trunc('week', timestamp) AS DATE) AS week_start, round(CAST(CAST(weight_kg AS DECIMAL(10,2)) AS DOUBLE) / (1.0278 - 0.0278 * reps), 2) AS est
           FROM workout_sets WHERE user_id IS NOT NULL AND weight_kg IS NOT NULL AND reps > 0),
w AS (SELECT user_id, machine_id, week_start, max(est) AS best_1rm FROM s GROUP BY user_id, machine_id, week_start)
SELECT user_id, machine_id, week_start, best_1rm,
       best_1rm - lag(best_1rm) OVER (PARTITION BY user_id, machine_id ORDER BY week_start) AS change
FROM w
