WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-03-01', DATE '2025-05-01', INTERVAL 1 DAY) t(d)),
grid AS (SELECT r.sensor_id, days.day FROM sensor_registry r CROSS JOIN days),
ev AS (SELECT sensor_id, CAST(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') OR regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(regexp_extract(timestamp, '\.(\d{1,6})', 1), ''), '0'), 6, '0') AS BIGINT)) END AS DATE) AS day, (temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 100) AS ok FROM sensor_readings)
SELECT g.sensor_id, g.day, count(ev.sensor_id) AS readings, count(ev.sensor_id) FILTER (WHERE ev.ok) AS valid_readings
FROM grid g LEFT JOIN ev ON ev.sensor_id = g.sensor_id AND ev.day = g.day
GROUP BY g.sensor_id, g.day
