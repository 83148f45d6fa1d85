SELECT machine_code, upper(brand) AS brand, upper(model) AS model, max_load_lbs, last_service,
       upper(status) AS status FROM machines
