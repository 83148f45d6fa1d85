SELECT status AS value_field, count(*) AS n_records FROM machines WHERE status IS NOT NULL AND status NOT IN ('Active', 'Service', 'Out of order') GROUP BY status
