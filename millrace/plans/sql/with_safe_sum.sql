SELECT ticket_id, coalesce(parts_cost, 0) + coalesce(labor_cost, 0) AS total_cost FROM maintenance_log
