-- uses: station_region_map, markets
SELECT *, observations / sum(observations) OVER (PARTITION BY box_region) AS share_of_box
FROM (
    SELECT code AS box_region, energy_region AS assigned_region,
        count(DISTINCT station) AS station_count, sum(observations)::BIGINT AS observations
    FROM station_region_map
    JOIN markets ON latitude BETWEEN south AND north AND longitude BETWEEN west AND east
    GROUP BY ALL
)
