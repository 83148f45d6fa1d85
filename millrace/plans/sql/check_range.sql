SELECT file_name, id, sensor_id, temperature FROM sensor_readings WHERE temperature < -50 OR temperature > 100 OR isnan(temperature)
