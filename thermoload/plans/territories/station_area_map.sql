SELECT station, latitude, longitude,
    first(box_id ORDER BY priority, box_id) AS box_id,
    first(region_code ORDER BY priority, box_id) AS region_code,
    count(box_id) AS matching_boxes
FROM (SELECT DISTINCT station, latitude, longitude FROM weather_daily)
LEFT JOIN service_areas
    ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
GROUP BY station, latitude, longitude
