WITH e AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') OR regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(regexp_extract(timestamp, '\.(\d{1,6})', 1), ''), '0'), 6, '0') AS BIGINT)) END AS event_time FROM sensor_readings),
d AS (SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1000000.0 AS delay FROM e WHERE event_time IS NOT NULL)
SELECT CAST(event_time AS DATE) AS day, count(*) AS readings, count(*) FILTER (WHERE delay > 3600) AS late_readings,
       max(delay) AS max_delay_seconds
FROM d GROUP BY 1
