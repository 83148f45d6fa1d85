WITH t AS (SELECT * FROM maintenance_log WHERE opened_at < TIMESTAMP '2025-05-01'
           AND (closed_at IS NULL OR closed_at >= TIMESTAMP '2025-05-01'))
SELECT m.machine_code, m.status, count(t.ticket_id) AS open_tickets,
       count(*) FILTER (lower(trim(t.kind, ' ')) = 'repair') AS open_repairs,
       min(t.opened_at) AS oldest_open_at,
       coalesce(count(*) FILTER (lower(trim(t.kind, ' ')) = 'repair') > 0
                AND lower(trim(m.status, ' ')) = 'active', false) AS active_under_repair
FROM (SELECT DISTINCT machine_code, status FROM machines) m LEFT JOIN t USING (machine_code)
GROUP BY m.machine_code, m.status
