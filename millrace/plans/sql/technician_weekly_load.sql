SELECT technician, CAST(date_trunc('week', opened_at) AS DATE) AS week_start, count(*) AS tickets,
       count(*) FILTER (WHERE closed_at IS NULL) AS open_tickets,
       sum(CASE WHEN closed_at IS NOT NULL AND closed_at > opened_at
                THEN (epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000.0 END) AS closed_hours
FROM maintenance_log GROUP BY 1, 2
