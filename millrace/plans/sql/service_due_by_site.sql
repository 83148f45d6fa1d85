WITH m AS (SELECT DISTINCT machine_code, site_code, last_service FROM machines WHERE max_load_lbs > 0),
f AS (SELECT *, coalesce(CAST(trunc(date_diff('month', last_service, DATE '2025-04-30') + CASE WHEN last_service = last_day(last_service) THEN 0 ELSE (30 - day(last_service)) / 31.0 END) AS INTEGER) >= 6, false) AS is_due FROM m)
SELECT site_code, count(*) AS machines, count(*) FILTER (WHERE is_due) AS due,
       count(*) FILTER (WHERE is_due) / count(*) AS due_share
FROM f GROUP BY site_code
