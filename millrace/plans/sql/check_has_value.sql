SELECT user_id, count(rpe) AS value_count FROM workout_sets GROUP BY user_id HAVING count(rpe) = 0
