SELECT machine_name, count(*) AS n FROM workout_sets WHERE rpe >= 8
GROUP BY machine_name ORDER BY n DESC, machine_name ASC NULLS LAST LIMIT 5
