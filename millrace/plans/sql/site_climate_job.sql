WITH landed AS (
       SELECT upper(trim(sensor_id, ' ')) AS sensor_id, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?| [0-9]{2}:[0-9]{2}:[0-9]{2})') THEN try_cast(rtrim(timestamp, 'Z') AS TIMESTAMP) END AS event_time,
              temperature, false AS old
       FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_name DESC) AS rn
             FROM sensor_readings WHERE id IS NOT NULL) WHERE rn = 1),
     old AS (SELECT upper(trim(sensor_id, ' ')) AS sensor_id,
                    CASE WHEN regexp_full_match(timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                         THEN try_strptime(timestamp, '%d/%m/%Y %H:%M') END AS event_time,
                    try_cast(replace(trim(temperature, ' '), ',', '.') AS DOUBLE) AS temperature, true AS old
             FROM (SELECT * FROM legacy_readings UNION ALL BY NAME SELECT * FROM logger_handover)),
     counted AS (SELECT *, CAST(event_time AS DATE) AS day
                 FROM (SELECT * FROM landed UNION ALL SELECT * FROM old)
                 WHERE event_time IS NOT NULL AND temperature BETWEEN -50 AND 100 AND NOT isnan(temperature))
SELECT site_code, day, count(DISTINCT sensor_id) AS sensors, count(*) AS readings,
       count(*) FILTER (old) AS old_readings, avg(temperature) AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM counted c JOIN sensor_registry USING (sensor_id)
WHERE NOT old OR NOT EXISTS (SELECT 1 FROM counted n WHERE NOT n.old AND n.sensor_id = c.sensor_id
                                                       AND n.day = c.day)
GROUP BY ALL
