SELECT md5(CAST(user_id AS VARCHAR) || '-' || CAST(timestamp AS VARCHAR) || '-' || CAST(machine_id AS VARCHAR)) AS set_id,
       user_id, CAST(machine_id AS INTEGER) AS machine_id, substring(machine_name, 1, 100) AS machine_name,
       timestamp AS trained_at, CAST(weight_kg AS DECIMAL(10,2)) AS weight_kg,
       CAST(reps AS INTEGER) AS reps, CAST(rpe AS INTEGER) AS rpe
FROM workout_sets WHERE user_id IS NOT NULL
