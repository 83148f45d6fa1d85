SELECT machine_code, brand, model, max_load_lbs, last_service, upper(status) AS status, site_code,
       months AS months_since_service, coalesce(months >= 6, false) AS service_due
FROM (SELECT *, CAST(trunc(date_diff('month', last_service, DATE '2025-04-30') + CASE WHEN last_service = last_day(last_service) THEN 0 ELSE (30 - day(last_service)) / 31.0 END) AS INTEGER) AS months FROM machines) WHERE max_load_lbs > 0
