SELECT lower(regexp_extract(replace(replace(replace(signup_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '^[^/?]*')) AS url_host, lower(nullif(regexp_extract(signup_url, 'utm_source=([^&]*)', 1), '')) AS utm_source, count(*) AS members FROM members GROUP BY 1, 2
