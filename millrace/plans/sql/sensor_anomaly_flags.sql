WITH f AS (SELECT DISTINCT ON (file_name) file_name, sensor_id, temperature FROM sensor_readings),
k AS (SELECT * FROM f WHERE (temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 100)),
s AS (SELECT sensor_id, avg(temperature) AS m, stddev_pop(temperature) AS sd FROM k GROUP BY sensor_id)
SELECT k.file_name, k.sensor_id, k.temperature,
       CASE WHEN s.sd <> 0 THEN (k.temperature - s.m) / s.sd END AS z,
       coalesce(abs(CASE WHEN s.sd <> 0 THEN (k.temperature - s.m) / s.sd END) > 3, false) AS is_anomaly
FROM k JOIN s ON k.sensor_id = s.sensor_id
