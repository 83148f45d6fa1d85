SELECT * FROM (SELECT r.sensor_id, r.site_code, 2 * 3961 * asin(sqrt(pow(sin(radians(s.latitude - r.latitude) / 2), 2) + cos(radians(r.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - r.longitude) / 2), 2))) * 1.60934 AS distance_km
               FROM sensor_registry r JOIN sites s ON r.site_code = s.site_code)
WHERE distance_km > 1.0
