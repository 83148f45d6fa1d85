SELECT DISTINCT status AS value_field FROM machines WHERE status IN ('Scrapped', 'Retired')
