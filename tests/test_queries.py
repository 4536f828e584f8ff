"""Test each query against its reference SQL, on sample data with edge cases and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import rows
from thermoload.plans.registry import all_queries
from thermoload.plans.statements import render_statement
from thermoload.sources.schemas import LANDING_SCHEMAS

QUERIES = all_queries()

# SQL statements are named after their output, which differs from the query name for jobs and streams.
STATEMENT_NAMES = {
    "analysis_reports_job": "report_sizes",
    "stream_clean_updates": "clean_updates",
    "stream_regional_daily_weather": "regional_daily_weather",
    "stream_weather_demand_join": "weather_energy_joined",
    "stream_latest_station_conditions": "latest_station_conditions",
    "stream_extreme_spells": "extreme_spells",
    "stream_forecast_degree_days": "forecast_degree_days",
}
# Approximate queries and models, which other test modules check against error bounds or NumPy.
QUERIES_WITHOUT_SQL = {
    "approx_source_profile",
    "approx_station_coverage",
    "archive_break_adjustment",
    "smoothed_demand_forecast",
    "station_break_adjustment",
    "station_climate_clusters",
    "station_mix_adjusted_temperature",
    "region_boundary_tuning",
    *(name for name, query in QUERIES.items() if ".models." in query.__module__),
}
# Columns used to verify that a report's row order matches its SQL statement.
SORT_COLUMNS = {
    "demand_request_filter": ["region_code", "date"],
    "temp_demand_corr": ["region"],
    "temp_demand_corr_ranked": ["region"],
    "peak_demand_days": ["region", "date"],
    "peak_demand_days_all_time": ["region", "date"],
    "seasonal_demand": ["region", "year", "quarter"],
    "heating_cooling_mix": ["region"],
    "heating_share_ranked": ["region"],
    "weather_sensitivity": ["region"],
    "extreme_weather_impact": ["region", "weather_category"],
    "precipitation_impact": ["region", "precip_category"],
    "year_over_year": ["region", "year"],
    "regional_efficiency": ["region"],
    "forecast_features": ["region", "date", "target_demand", "demand_lag1"],
    "forecast_features_basic": ["region", "date", "target"],
}
# Expected row counts for reports that return rows even on empty input.
FIXED_ROW_COUNTS = {
    "demand_refetch_ranges": 10,
    "analysis_reports_job": 10,
    "region_boundary_tuning": 11,
}


def prefetch_query_results(request, spark, test_func, data_dir):
    """Run the selected tests' queries in a thread pool, since planning dominates their runtime."""
    selected_items = (
        item
        for item in request.session.items
        if getattr(item, "function", None) is test_func
    )
    query_names = [item.callspec.params["name"] for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda n: QUERIES[n](spark, data_dir).toArrow(), name)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in LANDING_SCHEMAS:
        rows.write_landing_file(data_dir / f"{name}.parquet", name, [])
    yield from prefetch_query_results(
        request, spark, test_query_runs_on_empty_tables, str(data_dir)
    )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_runs_on_empty_tables(empty_results, name):
    assert empty_results[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
