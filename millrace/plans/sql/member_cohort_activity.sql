WITH m AS (SELECT user_id, CAST(date_trunc('month', joined_on) AS DATE) AS cohort_month FROM members),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM m GROUP BY cohort_month),
a AS (SELECT m.cohort_month, CAST(date_trunc('week', s.timestamp) AS DATE) AS week_start,
             count(DISTINCT s.user_id) AS active_members
      FROM workout_sets s JOIN m ON s.user_id = m.user_id GROUP BY 1, 2)
SELECT a.cohort_month, a.week_start, a.active_members, sz.cohort_size,
       a.active_members / sz.cohort_size AS active_share
FROM a JOIN sz ON a.cohort_month = sz.cohort_month
