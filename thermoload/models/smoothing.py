"""Simple exponential smoothing of daily demand, for regions without weather data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALPHAS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
FORECAST_SCHEMA = (
    "region_code string, days bigint, last_date date, alpha double, rmse_mwh double, "
    "forecast_mwh double"
)


def _smooth(histories: pd.Series, alphas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smooth all histories at once; return the RMSE and final level, indexed by alpha and history."""
    lengths = histories.map(len).to_numpy()
    values = np.zeros((lengths.max(), len(histories)))
    for column, history in enumerate(histories):
        values[: len(history), column] = history
    level = np.tile(values[0], (len(alphas), 1))
    sse = np.zeros_like(level)
    for step in range(1, len(values)):
        error = (values[step] - level) * (step < lengths)
        sse += error * error
        level += alphas[:, None] * error
    return np.sqrt(sse / (lengths - 1)), level


def smoothed_forecasts(
    daily: DataFrame, alphas: Sequence[float] = ALPHAS, min_days: int = 30
) -> DataFrame:
    """Forecast each region's demand one step ahead, using the alpha with the lowest in-sample RMSE.

    Missing dates are skipped, and ties are broken by the smallest alpha. The recurrence is
    sequential in time, so it is vectorized across all regions in an Arrow batch instead.
    """
    alpha_grid = np.array(sorted(alphas))

    def forecast_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rmse, level = _smooth(batch.pop("history"), alpha_grid)
            best_idx = rmse.argmin(axis=0), np.arange(len(batch))
            yield batch.assign(
                alpha=alpha_grid[best_idx[0]],
                rmse_mwh=rmse[best_idx],
                forecast_mwh=level[best_idx],
            )

    sorted_history = F.sort_array(F.collect_list(F.struct("date", "demand_mwh")))
    return (
        daily.groupBy("region_code")
        .agg(
            F.count("*").alias("days"),
            F.max("date").alias("last_date"),
            sorted_history["demand_mwh"].alias("history"),
        )
        .where(F.col("days") >= max(min_days, 2))
        .mapInPandas(forecast_partition, FORECAST_SCHEMA)
    )
