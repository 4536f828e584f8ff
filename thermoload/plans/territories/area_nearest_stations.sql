-- uses: station_positions
WITH centres AS (
    SELECT box_id, region_code, radians((lat_min + lat_max) / 2) AS phi,
        radians((lon_min + lon_max) / 2) AS theta
    FROM service_areas
    WHERE lat_min BETWEEN -90 AND lat_max AND lat_max <= 90
        AND lon_min BETWEEN -180 AND lon_max AND lon_max <= 180
),
distances AS (
    SELECT box_id, region_code, station, round(2 * 6371 * asin(least(1, sqrt(
        sin((a.phi - b.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((a.theta - b.theta) / 2) ** 2
    ))), 3) AS distance_km
    FROM centres AS a JOIN station_positions AS b ON abs(a.phi - b.phi) <= radians(1)
)
SELECT box_id, region_code,
    (row_number() OVER (PARTITION BY box_id ORDER BY distance_km, station))::INT AS nearness,
    station, distance_km
FROM distances
WHERE distance_km <= 100
QUALIFY nearness <= 5
