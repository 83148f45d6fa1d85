SELECT ticket_id, coalesce(quoted_cost, 0) - coalesce(parts_cost, 0) - coalesce(labor_cost, 0) AS cost_variance FROM maintenance_log
