SELECT r.file_name, r.sensor_id, g.model, r.temperature, g.rated_min, g.rated_max
FROM sensor_readings r JOIN sensor_registry g ON r.sensor_id = g.sensor_id
WHERE r.temperature IS NOT NULL AND NOT isnan(r.temperature) AND r.temperature BETWEEN -50 AND 100
  AND (r.temperature < g.rated_min OR r.temperature > g.rated_max)
