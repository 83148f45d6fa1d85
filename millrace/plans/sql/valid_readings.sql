SELECT * FROM sensor_readings
WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 100
