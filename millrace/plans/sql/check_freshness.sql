SELECT sensor_id, max(received_at) AS most_recent, TIMESTAMP '2025-04-30 00:00:00' AS threshold
FROM sensor_readings GROUP BY sensor_id HAVING max(received_at) < TIMESTAMP '2025-04-30 00:00:00'
