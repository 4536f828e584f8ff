-- uses: readings
WITH located AS MATERIALIZED (
    SELECT row_number() OVER () AS id, station, date, latitude, longitude, t,
        floor(latitude) AS south, floor(longitude) AS west
    FROM readings
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT own.station, date, own.latitude, own.longitude, own.t::DOUBLE AS temp_avg_c,
    round(avg(other.t)::DECIMAL(30, 9), 2)::DOUBLE AS neighbor_temp_c,
    count(DISTINCT other.station) AS neighbor_stations
FROM located AS own JOIN located AS other USING (date, south, west)
WHERE own.station != other.station
GROUP BY own.id, own.station, date, own.latitude, own.longitude, own.t
HAVING neighbor_stations >= 3 AND abs(sum(other.t - own.t)) > 10 * count(*)
