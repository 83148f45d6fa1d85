SELECT nullif(machine_code, '') AS machine_code, nullif(brand, '') AS brand, nullif(model, '') AS model,
       max_load_lbs, last_service, nullif(status, '') AS status, nullif(site_code, '') AS site_code
FROM machines
