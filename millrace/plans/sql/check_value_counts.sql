WITH a AS (SELECT sensor_id, count(*) AS num_rows FROM sensor_readings GROUP BY sensor_id),
b AS (SELECT sensor_id, count(*) AS num_rows FROM legacy_readings GROUP BY sensor_id)
SELECT * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
