SELECT 'legacy_readings' AS source_table, id, sensor_id, timestamp FROM legacy_readings
UNION ALL
SELECT 'sensor_readings', id, sensor_id, timestamp FROM sensor_readings
