WITH readings AS (
       SELECT site_code, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?| [0-9]{2}:[0-9]{2}:[0-9]{2})') THEN try_cast(rtrim(timestamp, 'Z') AS TIMESTAMP) END AS reading_time,
              file_name, temperature
       FROM (SELECT DISTINCT file_name, sensor_id, timestamp, temperature FROM sensor_readings
             WHERE temperature BETWEEN -50 AND 100 AND NOT isnan(temperature))
       JOIN sensor_registry USING (sensor_id)),
     newest AS (SELECT site_code, reading_time, min(file_name) AS file_name,
                       arg_min(temperature, file_name) AS temperature
                FROM readings WHERE reading_time IS NOT NULL GROUP BY ALL),
     tickets AS (SELECT ticket_id, site_code, opened_at FROM maintenance_log
                 LEFT JOIN (SELECT DISTINCT machine_code, site_code FROM machines) USING (machine_code)),
     found AS (SELECT t.*, n.* EXCLUDE (site_code), opened_at - reading_time <= INTERVAL 24 HOUR AS near
               FROM tickets t ASOF LEFT JOIN newest n
               ON t.site_code = n.site_code AND t.opened_at >= n.reading_time)
SELECT ticket_id, site_code, CASE WHEN near THEN file_name END AS file_name,
       CASE WHEN near THEN reading_time END AS reading_time,
       CASE WHEN near THEN temperature END AS temperature,
       CASE WHEN near THEN epoch_us(opened_at - reading_time) / 60e6 END AS minutes_before
FROM found
