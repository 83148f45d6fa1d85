WITH latest AS (
       SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?| [0-9]{2}:[0-9]{2}:[0-9]{2})') THEN try_cast(rtrim(timestamp, 'Z') AS TIMESTAMP) END AS event_time
       FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_name DESC) AS rn
             FROM sensor_readings WHERE id IS NOT NULL) WHERE rn = 1),
     judged AS (SELECT upper(trim(sensor_id, ' ')) AS sensor, id, event_time,
                       NOT coalesce(temperature BETWEEN -50 AND 100 AND NOT isnan(temperature), false) AS bad
                FROM latest WHERE event_time IS NOT NULL),
     runs AS (SELECT *, count(*) FILTER (NOT bad) OVER (PARTITION BY sensor ORDER BY event_time, id) AS goods
              FROM judged)
SELECT sensor, arg_min(id, (event_time, id)) FILTER (bad) AS first_id,
       min(event_time) FILTER (bad) AS started_at, max(event_time) FILTER (bad) AS last_bad_at,
       count(*) FILTER (bad) AS bad_readings,
       (SELECT min(g.event_time) FROM runs g
        WHERE g.sensor = r.sensor AND NOT g.bad AND g.goods = r.goods + 1) AS recovered_at
FROM runs r GROUP BY sensor, goods HAVING count(*) FILTER (bad) > 0
