SELECT 'sensor_readings' AS source_table, sensor_id FROM sensor_readings
UNION ALL
SELECT 'sensor_registry', sensor_id FROM sensor_registry
