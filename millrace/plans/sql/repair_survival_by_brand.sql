WITH repairs AS (
       SELECT machine_code, date_diff('microsecond', opened_at, coalesce(lead(opened_at) OVER w, TIMESTAMP '2025-05-01')) // 86400000000 AS days,
              lead(opened_at) OVER w IS NOT NULL AS finished
       FROM maintenance_log WHERE lower(trim(kind, ' ')) = 'repair' AND opened_at < TIMESTAMP '2025-05-01'
       WINDOW w AS (PARTITION BY machine_code ORDER BY opened_at, ticket_id)),
     runs AS (SELECT brand, days, finished FROM repairs JOIN (
              SELECT DISTINCT machine_code, nullif(upper(trim(brand, ' ')), '') AS brand FROM machines) USING (machine_code)),
     ends AS (SELECT brand, days, count(*) AS repairs FROM runs WHERE finished GROUP BY ALL),
     counted AS (SELECT e.brand, e.days, e.repairs,
                        (SELECT count(*) FROM runs r WHERE r.brand IS NOT DISTINCT FROM e.brand AND r.days >= e.days) AS at_risk
                 FROM ends e)
SELECT brand, CAST(days AS INT) AS days, at_risk, repairs,
       product(1 - repairs / at_risk) OVER (PARTITION BY brand ORDER BY days) AS survival
FROM counted
