SELECT ticket_id,
       CASE WHEN closed_at IS NULL OR labor_cost IS NULL OR closed_at = opened_at THEN NULL
            ELSE labor_cost / ((epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000.0) END AS labor_per_hour
FROM maintenance_log
