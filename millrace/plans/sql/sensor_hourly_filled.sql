WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_name DESC) AS rn
                          FROM sensor_readings WHERE id IS NOT NULL) WHERE rn = 1),
e AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') OR regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(regexp_extract(timestamp, '\.(\d{1,6})', 1), ''), '0'), 6, '0') AS BIGINT)) END AS event_time FROM d),
hours AS (
SELECT upper(trim(sensor_id, ' ')) AS sensor, date_trunc('hour', event_time) AS hour_start, count(*) AS n,
       avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM e WHERE event_time IS NOT NULL AND (temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 100) GROUP BY 1, 2),
gaps AS (SELECT *, lead(avg_temp) OVER w AS next_temp, date_diff('hour', hour_start, lead(hour_start) OVER w) AS gap
         FROM hours WINDOW w AS (PARTITION BY sensor ORDER BY hour_start))
SELECT sensor, hour_start, avg_temp, false AS is_filled FROM hours
UNION ALL
SELECT sensor, hour_start + to_hours(CAST(k AS INT)), avg_temp + (next_temp - avg_temp) * k / gap, true
FROM gaps, range(1, 6) AS steps(k) WHERE gap BETWEEN 2 AND 6 AND k < gap
