WITH o AS (SELECT *, lag(visit_no) OVER (PARTITION BY machine_code ORDER BY visit_no, ticket_id) AS previous_visit_no
           FROM maintenance_log)
SELECT ticket_id, machine_code, visit_no, previous_visit_no FROM o
WHERE previous_visit_no IS NOT NULL AND visit_no <> previous_visit_no + 1
