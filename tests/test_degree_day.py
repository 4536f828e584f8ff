"""Tests for the degree-day model and its derived outputs, with a NumPy least-squares reference."""

import datetime as dt
from functools import cache

import numpy as np
import pandas as pd
import pytest

from tests import rows
from tests.comparison import assert_same_rows
from tests.rows import joined_row
from thermoload.models import degree_day
from thermoload.plans.models import queries
from thermoload.plans.statements import render_statement

DEGREE_DAY_COLUMNS = ["heating_degree_days", "cooling_degree_days"]


@pytest.fixture(scope="module")
def regions(duck):
    """Return a function that loads daily demand and degree days by region at a base temperature."""
    duck.sql(f"CREATE TEMP TABLE days AS {render_statement('market_days')}")
    duck.sql(f"CREATE TEMP TABLE observed AS {render_statement('region_readings')}")

    @cache
    def load_daily_by_region(base=18):
        daily_pdf = duck.sql(f"""
            SELECT region, days.date, demand_mwh,
                round(avg(greatest({base} - t, 0))::DECIMAL(30, 9), 1)::DOUBLE heating_degree_days,
                round(avg(greatest(t - {base}, 0))::DECIMAL(30, 9), 1)::DOUBLE cooling_degree_days
            FROM days JOIN observed ON days.date = observed.date AND region = energy_region
            GROUP BY ALL
            """).df()
        return dict(list(daily_pdf.groupby("region")))

    return load_daily_by_region


def inputs(daily_pdf, date_column="date"):
    return np.column_stack(
        [
            np.ones(len(daily_pdf)),
            daily_pdf[DEGREE_DAY_COLUMNS],
            daily_pdf[date_column].dt.dayofweek >= 5,
        ]
    )


def fit(daily_pdf):
    if len(daily_pdf) < 30 or np.linalg.matrix_rank(inputs(daily_pdf)) < 4:
        return None
    return np.linalg.lstsq(inputs(daily_pdf), daily_pdf.demand_mwh)[0]


def rmse(daily_pdf, model):
    return np.sqrt(np.mean((daily_pdf.demand_mwh - inputs(daily_pdf) @ model) ** 2))


def fit_region_models(daily_by_region):
    fits = (
        (region, daily_pdf, fit(daily_pdf))
        for region, daily_pdf in daily_by_region.items()
    )
    return [
        (region, daily_pdf, model)
        for region, daily_pdf, model in fits
        if model is not None
    ]


def assert_matches_records(result_df, expected):
    assert expected
    records = [dict(zip(result_df.columns, row, strict=True)) for row in expected]
    assert_same_rows(
        result_df, rows.arrow(records, result_df.schema.toNullable().toDDL())
    )


def test_excludes_regions_with_insufficient_or_rank_deficient_data(spark):
    def make_series(region, offsets, cooling_fn, demand_fn=lambda n: 900_000 + n * n):
        def make_weather(n):
            return {
                "heating_degree_days": n % 5 / 10,
                "cooling_degree_days": cooling_fn(n),
            }

        return [
            joined_row(n, float(demand_fn(n)), region, **make_weather(n))
            for n in offsets
        ]

    weekdays = [n for n in range(70) if rows.day(n).weekday() < 5]
    records = [
        *make_series("short", range(29), lambda n: n % 3),
        *make_series("never hot", range(60), lambda n: 0.1),
        *make_series("collinear", range(60), lambda n: (7 - n % 5) * 3 / 10),
        *make_series("no weekends", weekdays, lambda n: n % 3),
        *make_series("constant", range(30), lambda n: n % 3, lambda n: 0.1),
        *make_series(
            "perfect",
            range(30),
            lambda n: n % 3,
            lambda n: 900_000 + 700 * (n % 5) + n % 3,
        ),
    ]
    joined_df = rows.make_joined_df(spark, records)
    models = {row.region: row for row in degree_day.fit_models(joined_df).collect()}
    assert models.keys() == {"constant", "perfect"}
    assert models["constant"].r_squared is None
    assert models["perfect"][2:] == pytest.approx((900_000, 7000, 1, 0, 0, 1), abs=1e-6)
    assert degree_day.find_anomalous_days(joined_df).isEmpty()


def test_backtest_does_not_leak_future_data(spark):
    def run_backtest(num_days):
        records = [
            joined_row(
                n, 100.0 + n, heating_degree_days=n % 5, cooling_degree_days=n % 3
            )
            for n in range(num_days)
        ]
        monthly_scores = degree_day.backtest(
            rows.make_joined_df(spark, records), 2023
        ).collect()
        return {row.month_date: row[2:] for row in monthly_scores}

    february = dt.date(2023, 2, 1)
    assert run_backtest(59)[february] == pytest.approx(run_backtest(200)[february])
