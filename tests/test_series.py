"""Test edge cases of demand series, station records and audits against hand-computed results."""

import datetime as dt

from tests import rows
from tests.rows import day, observation, update
from thermoload.operators import demand_series, stations

TODAY = dt.date(2024, 12, 31)
DEMAND_SCHEMA = "region_code string, date date, demand_mwh double"


def compute_daily_demand(spark, records):
    return demand_series.daily_demand(rows.table(spark, DEMAND_SCHEMA, records), TODAY)


def test_fill_gaps_interpolates_only_gaps_up_to_seven_days(spark):
    daily_df = compute_daily_demand(
        spark, [("A", day(0), 10.0), ("A", day(8), 18.0), ("A", day(17), 1.0)]
    )
    actual = rows.collect_tuples(
        demand_series.fill_gaps(daily_df).orderBy("date"), "demand_mwh", "is_filled"
    )
    assert actual == [
        (10, False),
        *((10 + n, True) for n in range(1, 8)),
        (18, False),
        (1, False),
    ]


def test_monthly_growth_is_null_when_previous_year_is_missing(spark):
    records = [("A", dt.date(year, 5, 1), year - 2019.0) for year in (2020, 2021, 2023)]
    growth_df = demand_series.monthly_growth(
        compute_daily_demand(spark, records)
    ).orderBy("year")
    assert rows.values(growth_df, "growth_factor") == [None, 2.0, None]


def test_peak_ties_resolve_to_earliest_date_despite_floating_point_error(spark):
    daily_df = compute_daily_demand(
        spark, [("A", day(1), 0.15), ("A", day(2), 0.1), ("A", day(2), 0.2)]
    )
    assert (0.1 + 0.2) / 2 > 0.15
    assert rows.values(demand_series.load_duration(daily_df), "peak_date") == [day(1)]
    assert rows.values(demand_series.coincident_peaks(daily_df), "peak_date") == [
        day(1)
    ]


def test_per_capita_demand_uses_latest_valid_population_as_of_each_year(spark):
    daily_df = compute_daily_demand(
        spark, [("A", dt.date(year, 1, 1), 8.0) for year in (2020, 2023)]
    )
    estimates = [("A", 2021, 1000), ("A", 2021, 2000), ("A", 2022, 0), ("A", 2024, 9)]
    population_df = rows.table(
        spark, "region_code string, estimate_year int, population long", estimates
    )
    per_capita_df = demand_series.compute_per_capita_demand(
        daily_df, population_df
    ).orderBy("year")
    assert rows.collect_tuples(
        per_capita_df, "estimate_year", "kwh_per_person_day"
    ) == [(None, None), (2021, 4.0)]


def test_missing_ranges_merge_nearby_gaps(spark):
    daily_df = compute_daily_demand(
        spark, [("A", day(n), 1.0) for n in (0, 2, 3, 6, 7, 8)]
    )
    ranges_df = demand_series.find_missing_ranges(
        daily_df, day(10), day(0), ["A"], bridge_days=2
    )
    assert sorted(rows.collect_tuples(ranges_df)) == [
        ("A", day(1), day(5), 3),
        ("A", day(9), day(10), 2),
    ]


def test_missing_ranges_include_absent_regions_and_leading_gaps_but_not_invalid_codes(
    spark,
):
    records = [("FPL", day(n), 1.0) for n in (2, 3)] + [
        ("fpl", day(0), 1.0),
        ("PJM ", day(1), 1.0),
    ]
    ranges_df = demand_series.find_missing_ranges(
        compute_daily_demand(spark, records), day(3), day(0), ["FPL", "PJM"]
    )
    assert sorted(rows.collect_tuples(ranges_df)) == [
        ("FPL", day(0), day(1), 2),
        ("PJM", day(0), day(3), 4),
    ]


def test_reporting_gap_requires_seven_missing_days_regardless_of_start_date(spark):
    records = [
        observation(f"S{n}", day(n + offset)) for n in range(8) for offset in (0, 7, 15)
    ]
    gaps_df = stations.find_reporting_gaps(rows.silver(spark, records), TODAY)
    assert sorted(rows.collect_tuples(gaps_df)) == [
        (f"S{n}", day(n + 8), day(n + 14), 7) for n in range(8)
    ]


def test_station_history_creates_new_version_when_attributes_revert(spark):
    names = [
        (0, None),
        (200, None),
        (201, None),
        (201, "Moved"),
        (202, None),
        (900, None),
    ]
    weather_df = rows.make_df(
        spark, "weather_daily", [observation("A", day(n), name=x) for n, x in names]
    )
    history_df = stations.station_history(weather_df).orderBy("version")
    assert rows.collect_tuples(history_df, "valid_from", "valid_to", "name") == [
        (day(0), day(201), None),
        (day(201), day(202), "Moved"),
        (day(202), None, None),
    ]
