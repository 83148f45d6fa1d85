SELECT 'sensor_readings' AS source_table, file_name, id, sensor_id, timestamp, temperature, pressure, status,
       received_at, CAST(NULL AS DOUBLE) AS humidity, CAST(NULL AS INTEGER) AS battery_pct
FROM sensor_readings
UNION ALL
SELECT 'legacy_readings', NULL, id, sensor_id, timestamp, CASE WHEN regexp_full_match(trim(temperature, ' '), '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)') THEN CAST(replace(trim(temperature, ' '), ',', '.') AS DOUBLE) WHEN trim(temperature, ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) END, NULL, NULL, NULL, humidity, battery_pct
FROM legacy_readings
