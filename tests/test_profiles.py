"""Test approximate data profiling statistics against exact counts."""

import numpy as np

from thermoload.plans.audits import queries


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_source_profile_is_exact_except_for_distinct_count_and_median(
    spark, landing, duck
):
    weather_by_year = dict(
        list(
            duck.sql("SELECT year(date) AS year, * FROM weather_daily")
            .df()
            .groupby("year")
        )
    )
    profile_rows = queries.approx_source_profile(spark, landing).collect()
    assert len(profile_rows) == 5 * len(weather_by_year)
    for row in profile_rows:
        column = weather_by_year[row.year][row.measure]
        non_null = column.dropna().to_numpy()
        assert (row.value_count, row.null_count) == (len(non_null), column.isna().sum())
        if not len(non_null):
            assert row[4:] == (None, None, 0, None)
            continue
        assert (row.min_value, row.max_value) == (non_null.min(), non_null.max())
        assert is_close_count(row.approx_distinct, len(np.unique(non_null)))
        max_side_count = max(
            (non_null < row.approx_median).sum(), (non_null > row.approx_median).sum()
        )
        assert max_side_count <= 0.51 * len(non_null) + 1
