WITH old AS (SELECT sensor_id,
                    CASE WHEN regexp_full_match(timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                         THEN try_strptime(timestamp, '%d/%m/%Y %H:%M') END AS event_time,
                    try_cast(replace(trim(temperature, ' '), ',', '.') AS DOUBLE) AS temperature
             FROM (SELECT * FROM legacy_readings UNION ALL BY NAME SELECT * FROM logger_handover)),
     new AS (SELECT sensor_id, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?| [0-9]{2}:[0-9]{2}:[0-9]{2})') THEN try_cast(rtrim(timestamp, 'Z') AS TIMESTAMP) END AS event_time,
                    temperature FROM sensor_readings),
     feeds AS (SELECT true AS legacy, * FROM old UNION ALL SELECT false, * FROM new)
SELECT upper(trim(sensor_id, ' ')) AS sensor, CAST(event_time AS DATE) AS day,
       count(*) FILTER (legacy) AS legacy_readings, count(*) FILTER (NOT legacy) AS landed_readings,
       avg(temperature) FILTER (legacy) AS legacy_avg,
       avg(temperature) FILTER (NOT legacy) AS landed_avg,
       avg(temperature) FILTER (NOT legacy) - avg(temperature) FILTER (legacy) AS mean_difference
FROM feeds WHERE event_time IS NOT NULL AND temperature BETWEEN -50 AND 100 AND NOT isnan(temperature)
GROUP BY ALL HAVING count(*) FILTER (legacy) > 0 AND count(*) FILTER (NOT legacy) > 0
