SELECT m.user_id, lower(trim(m.plan, ' ')) AS plan, m.home_site, s.opened_on AS site_opened_on,
       count(DISTINCT CAST(w.timestamp AS DATE)) AS training_days,
       min(CAST(w.timestamp AS DATE)) AS first_training_day,
       CAST(min(CAST(w.timestamp AS DATE)) - s.opened_on AS INTEGER) AS days_after_opening
FROM members m LEFT JOIN sites s ON s.site_code = m.home_site
LEFT JOIN workout_sets w ON w.user_id = m.user_id
GROUP BY m.user_id, m.plan, m.home_site, s.opened_on
