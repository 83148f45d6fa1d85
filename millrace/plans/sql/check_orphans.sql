SELECT r.sensor_id AS id FROM sensor_readings r
WHERE r.sensor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sensor_registry g WHERE g.sensor_id = r.sensor_id)
