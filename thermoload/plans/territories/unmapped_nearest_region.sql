-- uses: station_region_map, markets
WITH distances AS (
    SELECT *, least(greatest(latitude, south), north) AS edge_lat,
        least(greatest(longitude, west), east) AS edge_lon,
        round(2 * 6371 * asin(least(1, sqrt(sin(radians(edge_lat - latitude) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(edge_lat))
            * sin(radians(edge_lon - longitude) / 2) ** 2))), 3) AS distance_km
    FROM station_region_map
    JOIN markets ON latitude BETWEEN south - 3 AND north + 3
    WHERE energy_region = 'OTHER' AND longitude BETWEEN -180 AND 180
)
SELECT station, latitude, longitude, code AS nearest_region, distance_km, observations
FROM distances
WHERE distance_km <= 300
QUALIFY 1 = row_number() OVER (
    PARTITION BY station, latitude, longitude ORDER BY distance_km, precedence
)
