WITH a AS (SELECT sensor_id, count(*) AS c FROM sensor_readings GROUP BY sensor_id),
b AS (SELECT sensor_id, count(*) AS c FROM legacy_readings GROUP BY sensor_id),
j AS (SELECT coalesce(a.sensor_id, b.sensor_id) AS sensor_id, coalesce(a.c, 0) AS count_a, coalesce(b.c, 0) AS count_b
      FROM a FULL OUTER JOIN b ON a.sensor_id IS NOT DISTINCT FROM b.sensor_id)
SELECT sensor_id, count_a, count_b, abs(count_a - count_b) AS diff_count FROM j
