SELECT user_id, nullif(regexp_extract(signup_url, 'utm_source=([^&]*)', 1), '') AS utm_source FROM members
