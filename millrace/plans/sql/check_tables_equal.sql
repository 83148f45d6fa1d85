WITH a AS (SELECT machine_code, brand, model, status FROM machines),
b AS (SELECT machine_code, upper(brand) AS brand, upper(model) AS model, upper(status) AS status FROM machines)
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a' AS which_diff, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
