WITH iv AS (SELECT machine_code, opened_at AS s, closed_at AS e FROM maintenance_log
            WHERE closed_at IS NOT NULL AND closed_at > opened_at),
o AS (SELECT *, max(e) OVER (PARTITION BY machine_code ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM iv),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
                OVER (PARTITION BY machine_code ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island FROM o),
isl AS (SELECT machine_code, island, min(s) AS s, max(e) AS e FROM g GROUP BY machine_code, island),
h AS (SELECT machine_code, sum(epoch_us(e) - epoch_us(s)) / 3600000000.0 AS hours FROM isl GROUP BY machine_code),
c AS (SELECT machine_code,
             count(*) FILTER (WHERE closed_at IS NOT NULL AND closed_at > opened_at) AS closed_tickets,
             count(*) FILTER (WHERE closed_at IS NULL) AS open_tickets
      FROM maintenance_log GROUP BY machine_code)
SELECT c.machine_code, coalesce(h.hours, 0.0) AS downtime_hours, c.closed_tickets, c.open_tickets
FROM c LEFT JOIN h ON c.machine_code = h.machine_code
