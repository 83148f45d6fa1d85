SELECT CAST(CASE WHEN temperature < -50 THEN 0 WHEN temperature >= 100 THEN 16
                 ELSE floor((temperature + 50) / 10) + 1 END AS INTEGER) AS bucket, count(*) AS n
FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY 1
