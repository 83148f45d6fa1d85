SELECT sensor_id, count(temperature) / count(*) AS fill_rate FROM sensor_readings GROUP BY sensor_id HAVING count(temperature) / count(*) < 0.95 OR count(temperature) / count(*) > 1
