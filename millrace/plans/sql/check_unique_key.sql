SELECT sensor_id, id, count(*) AS n_records FROM sensor_readings GROUP BY sensor_id, id HAVING count(*) > 1
