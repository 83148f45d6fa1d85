WITH m AS (SELECT DISTINCT machine_code, site_code FROM machines)
SELECT m.site_code, t.kind, count(*) AS tickets,
       sum(coalesce(t.parts_cost, 0) + coalesce(t.labor_cost, 0)) AS total_cost
FROM maintenance_log t LEFT JOIN m ON t.machine_code = m.machine_code
GROUP BY m.site_code, t.kind
