WITH c AS (
  SELECT 'id_not_null' AS check_name, (SELECT count(*) FROM sensor_readings WHERE id IS NULL) AS failures,
         (SELECT count(*) FROM sensor_readings) AS n
  UNION ALL SELECT 'temperature_in_range',
         (SELECT count(*) FROM sensor_readings WHERE temperature < -50 OR temperature > 100 OR isnan(temperature)),
         (SELECT count(*) FROM sensor_readings)
  UNION ALL SELECT 'sensor_known',
         (SELECT count(*) FROM sensor_readings r WHERE NOT EXISTS
            (SELECT 1 FROM sensor_registry g WHERE g.sensor_id = r.sensor_id)),
         (SELECT count(*) FROM sensor_readings)
  UNION ALL SELECT 'machine_status_allowed',
         (SELECT count(*) FROM machines WHERE status IS NOT NULL AND status NOT IN ('Active', 'Service', 'Out of order')),
         (SELECT count(*) FROM machines)
  UNION ALL SELECT 'machine_code_unique',
         (SELECT count(*) FROM (SELECT machine_code FROM machines GROUP BY machine_code HAVING count(*) > 1)),
         (SELECT count(*) FROM machines)
  UNION ALL SELECT 'reps_positive', (SELECT count(*) FROM workout_sets WHERE reps < 1),
         (SELECT count(*) FROM workout_sets)
  UNION ALL SELECT 'visit_sequence',
         (SELECT count(*) FROM (SELECT visit_no, lag(visit_no) OVER (PARTITION BY machine_code ORDER BY visit_no, ticket_id) AS p
                                FROM maintenance_log) WHERE p IS NOT NULL AND visit_no <> p + 1),
         (SELECT count(*) FROM maintenance_log))
SELECT check_name, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN failures <= 0.01 * n THEN 'warn' ELSE 'error' END AS status
FROM c
