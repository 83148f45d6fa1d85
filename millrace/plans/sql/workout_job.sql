WITH s AS (SELECT user_id, substring(machine_name, 1, 100) AS machine_name, CAST(timestamp AS DATE) AS day,
                  CAST(weight_kg AS DECIMAL(10,2)) AS w, CAST(reps AS INTEGER) AS reps, CAST(rpe AS INTEGER) AS rpe
           FROM workout_sets WHERE user_id IS NOT NULL)
SELECT user_id, machine_name, day, CAST(sum(w * reps) AS DECIMAL(38,2)) AS volume,
       max(CASE WHEN reps > 0 THEN round(CAST(w AS DOUBLE) / (1.0278 - 0.0278 * reps), 2) ELSE 0 END) AS best_1rm,
       avg(rpe) AS avg_rpe, count(*) AS set_count
FROM s GROUP BY user_id, machine_name, day
