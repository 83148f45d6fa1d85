SELECT user_id,
       sum(CASE WHEN machine_name = 'Chest Press' THEN 1 ELSE 0 END) AS chest_press,
       sum(CASE WHEN machine_name = 'Leg Press' THEN 1 ELSE 0 END) AS leg_press,
       sum(CASE WHEN machine_name = 'Lat Pulldown' THEN 1 ELSE 0 END) AS lat_pulldown,
       sum(CASE WHEN machine_name = 'Squat Rack' THEN 1 ELSE 0 END) AS squat_rack,
       sum(CASE WHEN machine_name = 'Cable Row' THEN 1 ELSE 0 END) AS cable_row,
       sum(CASE WHEN machine_name = 'Shoulder Press' THEN 1 ELSE 0 END) AS shoulder_press,
       sum(CASE WHEN machine_name = 'Leg Curl' THEN 1 ELSE 0 END) AS leg_curl,
       sum(CASE WHEN machine_name = 'Pec Deck' THEN 1 ELSE 0 END) AS pec_deck,
       sum(CASE WHEN machine_name = 'Smith Machine' THEN 1 ELSE 0 END) AS smith_machine,
       sum(CASE WHEN machine_name = 'Hip Thrust' THEN 1 ELSE 0 END) AS hip_thrust,
       sum(CASE WHEN machine_name = 'Calf Raise' THEN 1 ELSE 0 END) AS calf_raise,
       sum(CASE WHEN machine_name = 'Dip Station' THEN 1 ELSE 0 END) AS dip_station
FROM workout_sets GROUP BY user_id
