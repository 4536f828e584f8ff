"""Tests for regional weather, the demand join and standard analyses, using hand-computed cases."""

from pyspark.sql import functions as F

from tests import rows
from tests.rows import day, joined_row, observation
from thermoload.operators import analysis, events, regional

DEMAND_SCHEMA = "date date, region_code string, demand_mwh double"


def test_degree_days_are_averaged_over_observations(spark):
    records = [observation("A", day(0), 100, 100)] * 2 + [
        observation("B", day(0), 300, 300)
    ]
    records += [
        observation("C", day(0), 300, None),
        observation("D", day(0), latitude=0.0),
    ]
    weather_df = regional.regional_daily_weather(rows.silver(spark, records))
    assert rows.collect_tuples(weather_df) == [
        (day(0), "PJM", 2, 16.7, 10.0, 30.0, None, 5.3, 4.0)
    ]


def test_base_temperature_is_configurable(spark):
    weather_df = regional.regional_daily_weather(
        rows.silver(spark, [observation()]), base_c=15.5
    )
    assert rows.collect_tuples(
        weather_df, "heating_degree_days", "cooling_degree_days"
    ) == [(10.5, 0.0)]


def test_join_requires_five_stations_and_keeps_all_matching_demand_rows(spark):
    records = [observation(station, day(0), 179, 179) for station in "ABCDE"]
    records += [observation(station, day(1)) for station in "ABCDD"]
    demand_rows = [
        (day(0), "PJM", 0.35),
        (day(0), "PJM", 2.0),
        (day(0), "pjm", 3.0),
        (day(1), "PJM", 4.0),
    ]
    weather_df = regional.regional_daily_weather(rows.silver(spark, records))
    joined_df = regional.join_weather_with_demand(
        weather_df, rows.table(spark, DEMAND_SCHEMA, demand_rows)
    )
    actual = rows.collect_tuples(
        joined_df, "demand_mwh", "avg_temp_f", "demand_per_hdd", "demand_per_cdd"
    )
    assert sorted(actual) == [(0.35, 64.2, 4.0, None), (2.0, 64.2, 20.0, None)]


def test_peak_days_assigns_temperature_categories(spark):
    categories = {
        31.9: "Extreme Cold",
        32.0: "Cold",
        50.0: "Moderate",
        75.0: "Moderate",
    }
    categories |= {75.1: "Hot", 90.0: "Hot", 90.1: "Extreme Heat"}
    joined_df = rows.make_joined_df(
        spark, [joined_row(avg_temp_f=temp_f) for temp_f in categories]
    )
    assert (
        dict(
            rows.collect_tuples(
                analysis.peak_days(joined_df), "avg_temp_f", "temp_category"
            )
        )
        == categories
    )


def test_peak_days_breaks_ties_by_region_then_date(spark):
    records = [
        joined_row(1),
        joined_row(0),
        joined_row(5, region="FPL"),
        joined_row(9, 101.0, "TVA"),
    ]
    peaks_df = analysis.peak_days(
        rows.make_joined_df(spark, [*records, joined_row(-1, 999.0)]), count=3
    )
    assert rows.collect_tuples(peaks_df, "region", "date") == [
        ("TVA", day(9)),
        ("FPL", day(5)),
        ("PJM", day(0)),
    ]


def test_null_precipitation_is_categorized_as_heavy_rain(spark):
    amounts = [0.0, -3.0, 4.99, 5.0, 20.0, None]
    joined_df = rows.make_joined_df(
        spark, [joined_row(avg_precipitation_mm=amount) for amount in amounts]
    )
    actual = rows.collect_tuples(
        analysis.precipitation_impact(joined_df), "precip_category", "days"
    )
    assert actual == [
        ("Heavy Rain", 2),
        ("Light Rain", 2),
        ("Moderate Rain", 1),
        ("No Rain", 1),
    ]


def test_extreme_weather_baseline_is_unweighted_mean_of_categories(spark):
    normal = [joined_row(n, demand) for n, demand in enumerate([9.0, 9.0, 10.0] * 5)]
    cold = [joined_row(20, demand, avg_temp_f=19.9) for demand in (10.0, 10.0, 11.0)]
    impact_df = analysis.extreme_weather_impact(
        rows.make_joined_df(spark, normal + cold)
    )
    assert rows.collect_tuples(impact_df, "days", "demand_vs_regional_avg") == [
        (3, 1.0),
        (15, -1.0),
    ]


def test_region_with_zero_degree_days_has_null_percentages_and_sorts_last(spark):
    records = [joined_row(region="A", heating_degree_days=0.0), joined_row(region="C")]
    records += [
        joined_row(region="B", heating_degree_days=0.1, cooling_degree_days=1.5)
    ]
    mix_df = analysis.heating_cooling_mix(rows.make_joined_df(spark, records))
    actual = rows.collect_tuples(mix_df, "region", "pct_heating", "pct_cooling")
    assert actual == [("C", 100.0, 0.0), ("B", 6.3, 93.8), ("A", None, None)]


def test_sensitivity_compares_rows_across_date_gaps_with_exact_thresholds(spark):
    series = [
        (0, 1.3, 100.0),
        (9, 2.3, 110.0),
        (9, 2.3, 500.0),
        (10, 12.3, 800.0),
        (11, 13.2, 1.0),
    ]
    joined_df = rows.make_joined_df(
        spark, [joined_row(n, mwh, avg_temp_c=temp_c) for n, temp_c, mwh in series]
    )
    assert rows.collect_tuples(analysis.weather_sensitivity(joined_df)) == [
        ("PJM", 20.0, 2)
    ]


def test_features_look_back_at_most_seven_rows(spark):
    records = [joined_row(3 * n, float(n)) for n in range(-1, 10)] + [
        joined_row(27, 50.0)
    ]
    joined_df = rows.make_joined_df(spark, records[::-1])
    features = rows.collect_tuples(
        analysis.forecast_features(joined_df),
        "target_demand",
        "demand_lag1",
        "demand_avg_7d",
    )
    assert features[:3] == [(0.0, None, None), (1.0, 0.0, 0.0), (2.0, 1.0, 0.5)]
    assert features[-2:] == [(9.0, 8.0, 5.0), (50.0, 9.0, 6.0)]
    targets = sorted(
        rows.values(analysis.forecast_examples(joined_df), "target_demand")
    )
    assert targets == list(range(1, 10))


def test_missing_day_ends_extreme_event(spark):
    records = [joined_row(n, 200.0, avg_temp_c=-10.0) for n in (0, 1, 3, 4, 6)]
    events_df = events.find_extreme_events(rows.make_joined_df(spark, records)).orderBy(
        "start_date"
    )
    actual = rows.collect_tuples(events_df, "start_date", "days", "demand_ratio")
    assert actual == [(day(0), 2, None), (day(3), 2, 1.0)]


def test_gas_prices_are_forward_filled_for_seven_days(spark):
    joined_df = rows.make_joined_df(spark, [joined_row(n) for n in (-1, 0, 7, 8)])
    prices = [
        ("PJM", day(0), -1.0),
        ("PJM", day(0), 4.0),
        ("PJM", day(7), None),
        ("TVA", day(8), 9.0),
    ]
    prices_df = rows.table(
        spark, "region_code string, trade_date date, usd_per_mmbtu double", prices
    )
    result_df = events.with_gas_prices(joined_df, prices_df).orderBy(F.col("date"))
    assert rows.values(result_df, "usd_per_mmbtu") == [None, 1.5, 1.5, None]
