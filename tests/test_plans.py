"""Test the physical plan properties that determine query performance at scale."""

import re

import pytest
from thermoload.plans.registry import all_queries

QUERIES = all_queries()
DECLARATIVE_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[2] in ("tables", "analysis")
]


@pytest.fixture
def plan(spark, small, setting, capsys):
    setting("spark.sql.maxMetadataStringLength", 10_000)

    def explain(name):
        QUERIES[name](spark, small).explain()
        return capsys.readouterr().out

    return explain


def find_file_scans(plan_text, table):
    return [
        line for line in plan_text.splitlines() if "FileScan" in line and table in line
    ]


@pytest.mark.parametrize("name", DECLARATIVE_QUERIES)
def test_plan_has_no_python_udfs_or_keyless_joins(plan, name):
    assert not re.search("Python|InPandas|Cartesian|NestedLoop", plan(name))


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("temp_demand_corr")
    (demand_scan,) = find_file_scans(plan_text, "demand_rows")
    assert (
        "EqualTo(type,D)" in demand_scan
        and "In(respondent" in demand_scan
        and "type_name" not in demand_scan
    )
    (weather_scan,) = find_file_scans(plan_text, "weather_daily")
    assert "GreaterThanOrEqual(date,2023-01-01)" in weather_scan
    assert "LessThanOrEqual(latitude,49.0)" in weather_scan
    assert not re.search("attrs|snow|precipitation", weather_scan)


@pytest.mark.parametrize("name", ["heating_cooling_mix", "heating_share_ranked"])
def test_single_year_report_pushes_down_date_range(plan, name):
    (scan,) = find_file_scans(plan(name), "weather_daily")
    assert "GreaterThanOrEqual(date,2023-01-01)" in scan
    assert "LessThanOrEqual(date,2023-12-31)" in scan


@pytest.mark.parametrize("name", ["bronze_demand", "silver_demand", "silver_weather"])
def test_row_level_transformations_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


def test_regex_and_coordinate_predicates_are_evaluated_once_per_scan(plan):
    plan_text = plan("weather_energy_joined")
    assert plan_text.count("RLIKE(value") == 1
    assert len(re.findall(r"latitude#\d+ >= 40\.5", plan_text)) == len(
        find_file_scans(plan_text, "weather_daily")
    )


def test_peak_days_use_top_k_instead_of_global_sort(plan):
    assert "TakeOrderedAndProject" in plan("peak_demand_days")
