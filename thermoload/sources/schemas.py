"""Input schemas. Nothing is inferred, so schema drift fails instead of propagating downstream."""

# Temperatures are in tenths of a degree Celsius, precipitation in tenths of a millimetre, snowfall
# and snow depth in millimetres. Each measure has a column of provider flags, named *_attrs.
WEATHER_MEASURES = ("temp_max", "temp_min", "precipitation", "snowfall", "snow_depth")

WEATHER_FIELDS = {
    "station": "string",
    "date": "date",
    "name": "string",
    "latitude": "double",
    "longitude": "double",
    "elevation": "double",
    **{measure: "double" for measure in WEATHER_MEASURES},
    **{f"{measure}_attrs": "string" for measure in WEATHER_MEASURES},
    "group_": "string",
}
WEATHER_COLUMNS = tuple(WEATHER_FIELDS)
WEATHER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in WEATHER_FIELDS.items()
)

# Fields of a demand API record. They are ingested as strings and cast in the bronze layer.
API_FIELDS = (
    "period",
    "respondent",
    "respondent-name",
    "type",
    "type-name",
    "value",
    "value-units",
)

BRONZE_DEMAND_SCHEMA = (
    "date date, region_code string, region_name string, data_type string, data_type_name string, "
    "demand_mwh double, units string, _ingested_at timestamp, _source string"
)

WEATHER_ENERGY_SCHEMA = (
    "date date, region string, station_count bigint, avg_temp_c double, min_temp_c double, "
    "max_temp_c double, avg_precipitation_mm double, heating_degree_days double, "
    "cooling_degree_days double, demand_mwh double, avg_temp_f double, demand_per_hdd double, "
    "demand_per_cdd double"
)

LANDING_SCHEMAS = {
    "weather_daily": WEATHER_SCHEMA,
    "weather_updates": f"update_id bigint, received_at timestamp, change_type string, {WEATHER_SCHEMA}",
    "weather_forecasts": (
        "station string, issued_at timestamp, target_date date, latitude double, "
        "longitude double, temp_max double, temp_min double"
    ),
    "demand_rows": ", ".join(
        f"{field.replace('-', '_')} string" for field in API_FIELDS
    ),
    "demand_pages": (
        "page_id bigint, fetch_id bigint, region_code string, start_date date, end_date date, "
        "page_offset int, page_length int, fetched_at timestamp, http_status int, body string"
    ),
    "service_areas": (
        "box_id bigint, region_code string, priority int, lat_min double, lat_max double, "
        "lon_min double, lon_max double"
    ),
    "served_population": "region_code string, estimate_year int, population bigint",
    "monthly_archive": (
        "station string, month_date date, latitude double, longitude double, temp_mean double"
    ),
    "gas_prices": "region_code string, trade_date date, usd_per_mmbtu double",
}
