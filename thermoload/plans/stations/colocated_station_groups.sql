-- uses: station_positions
WITH RECURSIVE links AS (
    SELECT a.station, b.station AS other
    FROM station_positions AS a
    JOIN station_positions AS b ON 0.5 >= 2 * 6371 * asin(least(1, sqrt(
        sin((a.phi - b.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((a.theta - b.theta) / 2) ** 2
    )))
),
chains AS (
    FROM links
    UNION
    SELECT chains.station, links.other FROM chains JOIN links ON links.station = chains.other
)
SELECT station, min(other) AS group_station, count(*) AS group_size
FROM chains
GROUP BY station
