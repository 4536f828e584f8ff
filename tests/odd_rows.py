"""Synthetic edge-case rows appended to the sample data before the query tests run."""

import datetime as dt

from tests.rows import body, box, day, forecast, hour, observation, page, report, update

BASE_ID = 10**12

WEATHER = [
    *[observation("COPIES", day(40), 312, 151, precipitation=7)] * 300,
    *(
        observation("CROWD", day(41), 100 + n, 0, latitude=40 + n / 1000)
        for n in range(200)
    ),
    observation("", day(1), name=""),
    observation("BARE", day(2), None, None, latitude=None, longitude=None),
    observation("BARE", day(70), None, None, latitude=None, longitude=None),
    observation("Ünïcode", day(3), name="\U0001f321 summit"),
    observation("Ünïcode", day(3), name="Ａ summit"),
    observation("LIMITS", day(4), 600, 500, latitude=42.0, longitude=-74.0),
    observation("LIMITS", day(5), -800, -900, latitude=37.0, longitude=-83.0),
    observation(
        "LIMITS", day(6), 601, 602, temp_max_attrs=" , x ", temp_min_attrs="lonely"
    ),
    observation("POLE 1", day(7), latitude=90.0, longitude=10.0),
    observation("POLE 2", day(7), latitude=90.0, longitude=-170.0),
    observation("EAST", day(7), latitude=-16.0, longitude=179.999),
    observation("WEST", day(7), latitude=-16.0, longitude=-179.999),
    observation("NOWHERE", day(7), latitude=1e300, longitude=-1e300),
    observation("ANCIENT", dt.date(1763, 1, 1)),
    *(
        observation("EPOCH", dt.date(1969, 12, 29) + dt.timedelta(n), -100, -200)
        for n in range(6)
    ),
    *(observation(f"FUTURE {n}", dt.date(2199, 6, 1), 400, 330) for n in range(5)),
]

UPDATES = [
    update(BASE_ID, "delete", station="COPIES", date=day(40)),
    update(BASE_ID + 1, "UPSERT", station="CROWD", date=day(41)),
    update(BASE_ID + 2, station="LIMITS", date=day(4), temp_max=1),
    *[update(BASE_ID + 3, station="LIMITS", date=day(4), temp_max=2)] * 2,
    update(BASE_ID + 4, "delete", hour(-1), station="LIMITS", date=day(4)),
    update(BASE_ID + 5, "delete", station="ANCIENT", date=dt.date(1763, 1, 1)),
    update(
        BASE_ID + 6, station="NEW", date=dt.date(2188, 1, 1), received_at=hour(11.99)
    ),
    *(
        update(
            BASE_ID + 7 + n, "delete", station=f"FUTURE {n}", date=dt.date(2199, 6, 1)
        )
        for n in range(5)
    ),
]

FORECASTS = [
    *[forecast("COPIES", day(40), hour(11.99), 300, 100)] * 3,
    forecast("MOVER", dt.date(2025, 1, 4), hour(0), 100, 0),
    forecast("MOVER", dt.date(2025, 1, 4), hour(1), 100, 0, latitude=None),
]

DEMAND = [
    *[report("2023-02-10", "812345.5")] * 40,
    *(report("2023041", str(800_000 + n)) for n in range(30)),
    report("2199-06-01", "999999.99"),
    report("2023366"),
    report("2023-02-30"),
    report("2023-01-05\n"),
    report("٢٠٢٣٠١٠٥"),
    *(
        report(value=text, respondent="TEXTS")
        for text in ("1e999", "Infinity", "1d", "\t5", ".5", "+5.")
    ),
    *(report("2023-03-01", text, "TIE") for text in ("0.1", "0.2", "0.3")),
    report("2023-02-01", "0.2", "TIE"),
    report(None, None, None, None),
]

PAGES = [
    page(BASE_ID, body([report(value=5), 7, None, "text", {}])),
    page(BASE_ID + 1, body([report()]) + " trailing"),
    page(BASE_ID + 2, body([report()])[:-1]),
    page(BASE_ID + 3, body([report(value="1")], "2"), fetch_id=BASE_ID + 3),
    page(
        BASE_ID + 4,
        body([report(value="2")] * 2, "2"),
        fetch_id=BASE_ID + 3,
        region_code="TVA",
    ),
    page(BASE_ID + 5, body([report(value="3")]), fetch_id=BASE_ID + 3, http_status=503),
    page(BASE_ID + 6, body([], "many")),
]

AREAS = [
    box(BASE_ID, -1e300, 1e300, -1e300, 1e300, priority=10**6),
    box(BASE_ID + 1, 40.0, 40.0, -78.0, -78.0, priority=-1),
    box(BASE_ID + 2, 40.0, 40.0, -78.0, -78.0, priority=-1),
    box(BASE_ID + 3, 89.0, 90.0, -180.0, 180.0),
    box(BASE_ID + 4, -16.1, -15.9, 179.9, 180.0),
    box(BASE_ID + 5, 41.0, 39.0, -79.0, -77.0),
    box(BASE_ID + 6, None, 41.0, -79.0, -77.0),
]

ROWS_BY_TABLE = {
    "weather_daily": WEATHER,
    "weather_updates": UPDATES,
    "weather_forecasts": FORECASTS,
    "demand_rows": DEMAND,
    "demand_pages": PAGES,
    "service_areas": AREAS,
}
