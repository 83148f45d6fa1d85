SELECT sensor_id, count(DISTINCT pressure) AS distinct_values FROM sensor_readings GROUP BY sensor_id HAVING count(DISTINCT pressure) = 1
