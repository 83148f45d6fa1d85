SELECT user_id, regexp_extract(replace(replace(replace(signup_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '^[^/?]*') AS url_host FROM members
