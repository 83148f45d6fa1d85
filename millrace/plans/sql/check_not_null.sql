SELECT file_name, sensor_id, received_at FROM sensor_readings WHERE id IS NULL
