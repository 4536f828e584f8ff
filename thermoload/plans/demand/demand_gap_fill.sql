-- uses: daily_demand
WITH calendar AS (
    SELECT region_code, min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date
    FROM daily_demand
    GROUP BY region_code
)
SELECT calendar.region_code, calendar.date,
    earlier.mwh + (later.mwh - earlier.mwh) * (calendar.date - earlier.date)
        / greatest(later.date - earlier.date, 1) AS demand_mwh,
    earlier.date != calendar.date AS is_filled
FROM calendar
ASOF JOIN daily_demand AS earlier
    ON earlier.region_code = calendar.region_code AND calendar.date >= earlier.date
ASOF JOIN daily_demand AS later
    ON later.region_code = calendar.region_code AND calendar.date <= later.date
WHERE later.date - earlier.date <= 8
