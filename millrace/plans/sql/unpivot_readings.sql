SELECT file_name, id, sensor_id, 'temperature' AS field_name, temperature AS value FROM sensor_readings
UNION ALL
SELECT file_name, id, sensor_id, 'pressure', pressure FROM sensor_readings
