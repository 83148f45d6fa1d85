SELECT ticket_id, opened_at, closed_at FROM maintenance_log WHERE NOT (closed_at >= opened_at)
