"""Degree-day model fitted with Huber loss, for utilities whose meter readings contain outliers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from thermoload.functions.dates import weekend_flag
from thermoload.models.degree_day import COEFFICIENTS, FEATURES
from thermoload.models.solvers import fit_huber, huber_losses

MODEL_SCHEMA = ", ".join(
    ["region string", "days bigint"]
    + [f"{name} double" for name in ("threshold_mwh", *COEFFICIENTS, "mean_loss")]
)


def fit_robust_models(
    daily: DataFrame, min_days: int = 60, threshold_fraction: float = 0.02
) -> DataFrame:
    """Fit one model per region, with the Huber threshold at ``threshold_fraction`` of median demand.

    Expects one row per region and date. Regions are fitted in parallel.
    """

    def fit_region(region_pdf: pd.DataFrame) -> pd.DataFrame:
        if len(region_pdf) < min_days:
            return pd.DataFrame()
        region_pdf = region_pdf.sort_values("date")
        demand = region_pdf["demand_mwh"].to_numpy()
        features = np.column_stack(
            [np.ones(len(region_pdf)), region_pdf[list(FEATURES.values())]]
        )
        threshold = threshold_fraction * np.median(demand)
        coefficients = fit_huber(features, demand, threshold)
        loss = huber_losses(demand - features @ coefficients, threshold).mean()
        model = (len(region_pdf), threshold, *coefficients, loss)
        return pd.DataFrame([(region_pdf["region"].iloc[0], *model)])

    return (
        daily.withColumn("weekend", weekend_flag("date"))
        .select("region", "date", *FEATURES.values(), "demand_mwh")
        .groupBy("region")
        .applyInPandas(fit_region, MODEL_SCHEMA)
    )
