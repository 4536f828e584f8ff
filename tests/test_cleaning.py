"""Tests for data quality rules, the silver tables and the summaries built on them."""

import datetime as dt
from itertools import product

import pytest

from tests import rows
from tests.rows import day, observation, report
from thermoload.operators import cleaning, quality

TODAY = dt.date(2024, 12, 31)


def test_quality_score_counts_non_null_core_measurements(spark):
    null_patterns = list(product([0, None], repeat=3))
    records = [
        observation("A", day(0), a, b, precipitation=c, snowfall=1)
        for a, b, c in null_patterns
    ]
    scores = rows.values(rows.silver(spark, records), "data_quality_score")
    assert scores == [pattern.count(0) for pattern in null_patterns]


def test_warning_rules_count_violations_without_dropping_rows(spark):
    dates = [dt.date(2019, 12, 31), dt.date(2020, 1, 1), TODAY, TODAY + dt.timedelta(1)]
    records = [observation(date=date) for date in dates] + [observation(temp_max=9999)]
    converted_df = cleaning.convert_weather(
        rows.make_df(spark, "weather_daily", records)
    )
    validator = quality.QualityValidator(
        converted_df, "weather", quality.weather_rules(dates[1], TODAY)
    )
    assert rows.values(validator.kept, "date") == dates
    assert rows.collect_tuples(
        validator.violations(), "rule_name", "checked_rows", "failed_rows"
    ) == [
        ("valid_temp_max_range", 5, 1),
        ("valid_temp_min_range", 5, 0),
        ("temp_max_gte_min", 5, 0),
        ("valid_date", 5, 2),
    ]


def test_rule_rejects_unknown_violation_action():
    with pytest.raises(ValueError, match="on_violation"):
        quality.Rule("positive", "x > 0", "ignore")


def test_silver_demand_keeps_in_range_actual_demand_regardless_of_date(spark):
    records = [
        report(value=text) for text in ("0", "-1", "0.1", "999999.9", "1000000", None)
    ]
    records += [
        report(kind="DF"),
        report(kind="d"),
        report(kind=None),
        report("x", "5", None),
    ]
    silver_df = cleaning.clean_demand(
        cleaning.parse_demand(rows.make_df(spark, "demand_rows", records))
    )
    assert rows.values(silver_df, "demand_mwh") == [0.1, 999999.9, 5.0]


def test_requested_demand_is_sorted_and_filtered_by_exact_region_code_and_date(spark):
    records = [
        report("20230102"),
        report("2023001"),
        report(respondent="CISO", value="n/a"),
    ]
    records += [report(respondent="pjm"), report("2019-12-31"), report("2025-01-01")]
    bronze_df = cleaning.parse_demand(rows.make_df(spark, "demand_rows", records))
    actual = rows.collect_tuples(
        cleaning.select_requested_demand(bronze_df, TODAY), "region_code", "date"
    )
    assert actual == [("CISO", day(0)), ("PJM", day(0)), ("PJM", day(1))]
