SELECT user_id, machine_id, machine_name, weight_kg, reps, rpe, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, timestamp, machine_id
                               ORDER BY weight_kg DESC NULLS LAST, reps DESC NULLS LAST, rpe DESC NULLS LAST,
                                        machine_name ASC NULLS LAST) AS rn
  FROM workout_sets) WHERE rn = 1
