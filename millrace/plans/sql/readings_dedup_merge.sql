SELECT id, file_name, sensor_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') OR regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(regexp_extract(timestamp, '\.(\d{1,6})', 1), ''), '0'), 6, '0') AS BIGINT)) END AS event_time, temperature, pressure, status, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_name DESC) AS rn
      FROM sensor_readings WHERE id IS NOT NULL)
WHERE rn = 1
