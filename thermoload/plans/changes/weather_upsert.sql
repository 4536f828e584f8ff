WITH winners AS (
    FROM weather_updates
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station, date ORDER BY received_at DESC, update_id DESC
    )
)
FROM weather_daily ANTI JOIN winners USING (station, date)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, change_type) FROM winners WHERE change_type = 'upsert'
