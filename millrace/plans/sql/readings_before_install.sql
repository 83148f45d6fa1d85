WITH e AS (SELECT sensor_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') OR regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(regexp_extract(timestamp, '\.(\d{1,6})', 1), ''), '0'), 6, '0') AS BIGINT)) END AS event_time FROM sensor_readings)
SELECT g.sensor_id, g.installed_on, min(e.event_time) AS first_event_time, count(*) AS early_readings
FROM e JOIN sensor_registry g ON e.sensor_id = g.sensor_id
WHERE e.event_time IS NOT NULL AND CAST(e.event_time AS DATE) < g.installed_on
GROUP BY g.sensor_id, g.installed_on
