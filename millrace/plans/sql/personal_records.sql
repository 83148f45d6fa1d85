WITH s AS (SELECT user_id, machine_id, timestamp, round(CAST(CAST(weight_kg AS DECIMAL(10,2)) AS DOUBLE) / (1.0278 - 0.0278 * reps), 2) AS est FROM workout_sets
           WHERE user_id IS NOT NULL AND weight_kg IS NOT NULL AND reps > 0),
b AS (SELECT *, max(est) OVER (PARTITION BY user_id, machine_id) AS best FROM s)
SELECT user_id, machine_id, max(best) AS best_1rm, min(timestamp) FILTER (WHERE est = best) AS first_reached_at,
       count(*) AS sets
FROM b GROUP BY user_id, machine_id
