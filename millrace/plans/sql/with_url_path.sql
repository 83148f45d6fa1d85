SELECT user_id, CASE WHEN signup_url IS NULL THEN NULL WHEN strpos(replace(replace(signup_url, 'http://', ''), 'https://', ''), '/') > 0 THEN regexp_extract(replace(replace(signup_url, 'http://', ''), 'https://', ''), '^[^/]*/([^?]*)', 1) ELSE '' END AS url_path FROM members
