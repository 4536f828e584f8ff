"""Query tests on small landing tables with hand-calculated expected values."""

import datetime as dt
import math

import pytest

from tests import rows
from tests.rows import box, day, forecast, observation, report
from thermoload.plans.registry import all_queries
from thermoload.sources.schemas import LANDING_SCHEMAS

QUERIES = all_queries()
TVA_LOCATION = {"latitude": 35.0, "longitude": -85.0}

# Day offset from Sunday, 1 January 2023; mean temperature in degrees Celsius; demand.
PJM_DAYS = [(-1, -5, 700), (0, 8, 300), (1, 13, 100), (2, 18, 200)]
TVA_DAYS = [(180, 33, 150), (181, 33, 301)]
MARKET_TABLES = {
    "weather_daily": [
        observation(f"{region} {n}", day(offset), 10 * temp, 10 * temp, **location)
        for region, location, days in (
            ("PJM", {}, PJM_DAYS),
            ("TVA", TVA_LOCATION, TVA_DAYS),
        )
        for offset, temp, _ in days
        for n in range(5)
    ],
    "demand_rows": [
        report(str(day(offset)), str(demand), region)
        for region, days in (("PJM", PJM_DAYS), ("TVA", TVA_DAYS))
        for offset, _, demand in days
    ],
}


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name, **tables):
        inputs = tables or MARKET_TABLES
        for table in LANDING_SCHEMAS:
            rows.write_landing_file(
                tmp_path / f"{table}.parquet", table, inputs.get(table, [])
            )
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def assert_rows(df, expected, *columns):
    assert rows.collect_tuples(df, *columns) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_correlations(ask):
    # Temperatures deviate by -5, 0, 5 and demand by 100, -100, 0: r = -500 / sqrt(50 * 20000).
    expected = [("PJM", -0.5, 0.5, None, 3), ("TVA", None, None, None, 2)]
    assert_rows(ask("temp_demand_corr"), expected)
    assert_rows(
        ask("temp_demand_corr_ranked"), [("PJM", -0.5, 200), ("TVA", None, 225.5)]
    )


def test_lagged_correlations(ask):
    # At a one-day lag, heating degree days are 23, 10, 5 for a demand of 300, 100, 200.
    lagged_df = (
        ask("lagged_weather_corr")
        .filter("region = 'PJM' AND lag_days > 0")
        .orderBy("lag_days")
    )
    lag1_corr = 1300 / math.sqrt((23**2 + 10**2 + 5**2 - 38**2 / 3) * 20_000)
    expected = [(1, 3, lag1_corr, None), (2, 2, -1, None), (3, 1, None, None)]
    assert_rows(lagged_df.drop("region"), expected)


def test_all_time_peak_demand_days(ask):
    expected = [
        (700, 23, "Extreme Cold"),
        (301, 91.4, "Extreme Heat"),
        (300, 46.4, "Moderate"),
        (200, 64.4, "Moderate"),
        (150, 91.4, "Extreme Heat"),
        (100, 55.4, "Moderate"),
    ]
    assert_rows(
        ask("peak_demand_days_all_time"),
        expected,
        "demand_mwh",
        "avg_temp_f",
        "condition",
    )


def test_quarterly_and_yearly_aggregates(ask):
    expected_quarterly = [
        ("PJM", 2022, 4, 23, 700, 700, 700, 23, 0),
        ("PJM", 2023, 1, 55.4, 200, 100, 300, 15, 0),
        ("TVA", 2023, 2, 91.4, 150, 150, 150, 0, 15),
        ("TVA", 2023, 3, 91.4, 301, 301, 301, 0, 15),
    ]
    assert_rows(ask("seasonal_demand"), expected_quarterly)
    expected_yearly = [
        (2022, -5, 700, 23, 0),
        (2023, 13, 200, 15, 0),
        (2023, 33, 226, 0, 30),
    ]
    assert_rows(ask("year_over_year").drop("region"), expected_yearly)


def test_efficiency_excludes_days_without_degree_days(ask):
    # 300 / 10 and 100 / 5; 150 / 15 and 301 / 15, which is rounded to 20.
    assert_rows(
        ask("regional_efficiency"),
        [("PJM", 25, None, 200, 2), ("TVA", None, 15, 226, 2)],
    )


def test_features_begin_at_year_start_and_include_calendar_columns(ask):
    expected = [
        (300, None, None, 1, 1),
        (100, 300, 300, 2, 1),
        (200, 100, 200, 3, 1),
        (150, None, None, 6, 6),
        (301, 150, 150, 7, 7),
    ]
    columns = "target", "demand_lag1", "demand_avg_7d", "day_of_week", "month"
    assert_rows(ask("forecast_features_basic"), expected, *columns)
    assert rows.values(ask("forecast_features"), "is_weekend") == [1, 0, 0, 0, 1]


def test_grid_cells_are_weighted_by_area_not_station_count(ask):
    north_rows = [
        observation(temp_max=temp, temp_min=temp, latitude=40.2) for temp in (100, 200)
    ]
    south_rows = [observation(temp_max=60, temp_min=60, latitude=38.9)]
    north_weight, south_weight = (
        math.cos(math.radians(center_lat)) for center_lat in (40.5, 38.5)
    )
    means = [
        (a * north_weight + b * south_weight) / (north_weight + south_weight)
        for a, b in ((15, 6), (4, 12), (1, 0))
    ]
    result_df = ask("gridded_degree_days", weather_daily=north_rows + south_rows)
    assert_rows(result_df, [(day(0), "PJM", 2, *means)])


def test_forecast_errors(ask):
    issued_at = dt.datetime(2022, 12, 31, 23, tzinfo=dt.timezone.utc)
    forecasts = [
        forecast("A", day(0), issued_at, high, 0) for high in (160, 160, 40, 9999)
    ]
    forecasts.append(forecast("B", day(0), issued_at, 100, 0))
    weather = [observation(temp_max=80), observation(temp_max=120)]
    result_df = ask(
        "weather_forecast_error", weather_daily=weather, weather_forecasts=forecasts
    )
    assert_rows(result_df, [("PJM", 1, 3, 1, 3, 3)])


def test_design_temperatures(ask):
    weather = [observation(temp_max=200 + n, temp_min=n) for n in range(1, 102)]
    result_df = ask("approx_temperature_percentiles", weather_daily=weather)
    assert_rows(result_df, [("PJM", 1, 101, 0.2, 15.1, 30)])


def test_anomalies_and_trend_for_station_warming_one_degree_per_year(ask):
    weather = [
        observation(
            "A", dt.date(2020 + year, month, day_of_month), *[10 * (month + year)] * 2
        )
        for year in range(4)
        for month in range(1, 13)
        for day_of_month in range(1, 21 if year < 3 else 20)
    ]
    may_df = ask("station_temperature_anomalies", weather_daily=weather).filter(
        "month = 5"
    )
    assert_rows(
        may_df.orderBy("year"),
        [("A", 2020 + n, 5, 5 + n, 6, n - 1, 3) for n in range(3)],
    )
    # Year variance is 2/3 and month variance 143/1728 (years squared); anomalies depend on year.
    slope = (2 / 3) / (2 / 3 + 143 / 1728)
    trend_df = ask("station_temperature_trend", weather_daily=weather)
    assert_rows(trend_df, [("A", 36, 2020, 2022, 10 * slope)])


def test_nearest_region_and_bounding_box_overlap(ask):
    stations = [("one degree", 50, -100), ("three degrees", 52, -100), ("own", 44, -76)]
    stations += [("taken", 41, -76)] * 3
    weather = [
        observation(name, latitude=lat, longitude=lon) for name, lat, lon in stations
    ]
    nearest_df = ask("unmapped_nearest_region", weather_daily=weather)
    assert_rows(nearest_df, [("one degree", 50, -100, "MISO", 111.195, 1)])
    assert sorted(
        rows.collect_tuples(ask("region_box_overlap", weather_daily=weather))
    ) == [
        ("NYIS", "NYIS", 1, 1, 0.25),
        ("NYIS", "PJM", 1, 3, 0.75),
        ("PJM", "PJM", 1, 3, 1),
    ]


def test_stations_are_aggregated_across_utility_service_areas(ask):
    areas = [
        box(1, 0, 2, 0, 1),
        box(2, 3, 5, 0, 1) | {"region_code": "U1"},
        box(3, 5, 6, 0, 1, 0),
    ]
    weather = [
        observation(str(n), temp_max=20 * n, latitude=n, longitude=1) for n in range(6)
    ]
    demand = [report(value="800", respondent=code) for code in ("U1", "U1", "u1", "U3")]
    tables = {"weather_daily": weather, "service_areas": areas, "demand_rows": demand}
    result_df = ask("area_weather_energy", **tables)
    assert_rows(
        result_df, [(day(0), "U1", 5, 2, 0, 8, None, 16, 0, 800, 35.6, 50, None)] * 2
    )


def test_seasonal_profile_and_load_duration(ask):
    demand = [report(str(day(n)), str(10 * n + 10)) for n in range(11)]
    profile_df = ask("demand_seasonal_profile", demand_rows=demand)
    sunday_and_overall_df = profile_df.filter(
        "month IS NULL AND coalesce(day_of_week, 1) = 1"
    )
    expected = [("PJM", None, 1, 2, 45, 0.75), ("PJM", None, None, 11, 60, 1)]
    assert_rows(sunday_and_overall_df.orderBy("days"), expected)
    duration_df = ask("load_duration", demand_rows=demand)
    assert_rows(duration_df, [("PJM", 2023, 11, 110, day(10), 6 / 11, 60, 100, 110)])


def test_published_forecasts(ask):
    values = [
        (0, "100", "D"),
        (0, "130", "DF"),
        (1, "300", "D"),
        (1, "290", "DF"),
        (2, "9", "DF"),
    ]
    demand = [report(str(day(n)), value, kind=kind) for n, value, kind in values]
    result_df = ask("published_forecast_error", demand_rows=demand)
    assert_rows(result_df, [("PJM", 2023, 2, 10, 20, 0.1)])


def test_infill_imputes_mean_of_three_other_stations_plus_station_offset(ask):
    missing_keys = {("A", 5), ("A", 6), ("B", 6), ("A", 32)}
    weather = [
        observation(name, day(n), 10 * n + temp_offset, 10 * n + temp_offset)
        for name, temp_offset in zip("ABCD", (50, 0, 10, 20))
        for n in range(33)
        if (name, n) not in missing_keys
    ]
    result_df = ask("station_temperature_infill", weather_daily=weather)
    assert_rows(result_df.filter("is_filled"), [("A", 40, -78, day(5), 10, True)])
    assert result_df.count() == len(weather) + 1
