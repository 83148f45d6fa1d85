WITH landed AS (SELECT *, CAST(received_at AS DATE) AS day FROM sensor_readings),
     days AS (SELECT day, count(*) AS landed_rows FROM landed GROUP BY 1),
     states AS (SELECT d.day, l.id, max((l.received_at, l.file_name)) AS latest
                FROM days d JOIN landed l ON l.day <= d.day WHERE l.id IS NOT NULL GROUP BY 1, 2),
     named AS (SELECT s.day, s.id, f.file_name, f.temperature,
                      lag(f.file_name) OVER (PARTITION BY s.id ORDER BY s.day) AS before
               FROM states s JOIN (SELECT DISTINCT id, received_at, file_name, temperature FROM landed) f
               ON f.id = s.id AND (f.received_at, f.file_name) = s.latest)
SELECT day, any_value(landed_rows) AS landed_rows,
       count(*) FILTER (id IS NOT NULL AND before IS NULL) AS new_ids,
       count(*) FILTER (before <> file_name) AS replaced_ids, count(id) AS total_ids,
       avg(temperature) FILTER (temperature BETWEEN -50 AND 100 AND NOT isnan(temperature)) AS avg_temp
FROM days LEFT JOIN named USING (day) GROUP BY day
