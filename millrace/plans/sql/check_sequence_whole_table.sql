WITH n AS (SELECT CAST(substr(id, 3) AS BIGINT) AS record_no FROM legacy_readings
           WHERE regexp_full_match(id, 'L-[0-9]{1,18}')),
     o AS (SELECT record_no, lag(record_no) OVER (ORDER BY record_no) AS previous_record_no FROM n)
SELECT * FROM o WHERE record_no <> previous_record_no + 1
