SELECT lower(regexp_extract(replace(replace(replace(firmware_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '^[^/?]*')) AS firmware_host,
       nullif(regexp_extract(firmware_url, '[?&]build=([^&#]*)', 1), '') AS build,
       count(*) AS sensors
FROM sensor_registry GROUP BY 1, 2
