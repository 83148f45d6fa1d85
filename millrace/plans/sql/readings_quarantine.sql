WITH e AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') OR regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(regexp_extract(timestamp, '\.(\d{1,6})', 1), ''), '0'), 6, '0') AS BIGINT)) END AS event_time FROM sensor_readings)
SELECT file_name, id, sensor_id,
       CASE WHEN id IS NULL THEN 'missing_id'
            WHEN event_time IS NULL THEN 'bad_timestamp'
            WHEN NOT EXISTS (SELECT 1 FROM sensor_registry g WHERE g.sensor_id = e.sensor_id) THEN 'unknown_sensor'
            WHEN NOT (temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 100) THEN 'bad_temperature' END AS reason
FROM e
WHERE id IS NULL OR event_time IS NULL OR NOT (temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 100)
   OR NOT EXISTS (SELECT 1 FROM sensor_registry g WHERE g.sensor_id = e.sensor_id)
