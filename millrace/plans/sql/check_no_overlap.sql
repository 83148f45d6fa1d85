WITH o AS (SELECT *, lead(opened_at) OVER w AS next_opened_at, row_number() OVER w AS rn,
                  count(*) OVER (PARTITION BY machine_code) AS cnt
           FROM maintenance_log
           WINDOW w AS (PARTITION BY machine_code ORDER BY opened_at, closed_at NULLS LAST, ticket_id))
SELECT ticket_id, machine_code, opened_at, closed_at, next_opened_at FROM o
WHERE NOT coalesce(opened_at < closed_at AND (rn = cnt OR closed_at <= next_opened_at), false)
