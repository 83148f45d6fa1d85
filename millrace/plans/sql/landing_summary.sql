WITH o AS (SELECT *, row_number() OVER (ORDER BY received_at, file_name) AS pos FROM sensor_readings),
x AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY pos) > 1 AS redelivered,
             CASE WHEN id IS NULL THEN false ELSE min(pos) OVER (PARTITION BY id) < pos END AS id_seen
      FROM o)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS files,
       count(*) FILTER (WHERE redelivered) AS redelivered,
       count(*) FILTER (WHERE NOT redelivered AND id_seen) AS repeated_ids,
       count(*) FILTER (WHERE id IS NULL) AS null_ids
FROM x GROUP BY 1
