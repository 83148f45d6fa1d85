SELECT id, sensor_id,
       CASE WHEN regexp_full_match(timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(timestamp, '%d/%m/%Y %H:%M') END AS event_time,
       CASE WHEN regexp_full_match(trim(temperature, ' '), '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)') THEN CAST(replace(trim(temperature, ' '), ',', '.') AS DOUBLE) WHEN trim(temperature, ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS temperature, humidity, battery_pct
FROM legacy_readings
