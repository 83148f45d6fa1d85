WITH e AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') OR regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(regexp_extract(timestamp, '\.(\d{1,6})', 1), ''), '0'), 6, '0') AS BIGINT)) END AS event_time FROM sensor_readings)
SELECT sensor_id, CAST(event_time AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE upper(trim(status, ' ')) = 'SENSOR_ERROR') AS faults,
       count(*) FILTER (WHERE NOT (temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 100)) AS bad_temperature,
       count(*) FILTER (WHERE upper(trim(status, ' ')) = 'SENSOR_ERROR') / count(*) AS fault_rate
FROM e WHERE event_time IS NOT NULL GROUP BY 1, 2
