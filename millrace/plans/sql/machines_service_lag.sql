WITH s AS (SELECT coalesce((SELECT last_service FROM machines WHERE last_service IS NOT NULL
                            ORDER BY last_service DESC LIMIT 1), DATE '2025-01-01') AS latest)
SELECT machine_code, last_service, s.latest AS latest_service,
       CAST(s.latest - last_service AS INTEGER) AS days_behind
FROM machines, s
