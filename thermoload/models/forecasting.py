"""Per-region day-ahead demand forecasting and peak-day classification.

The forecaster is a linear model on weather, calendar and lagged demand features, fitted with Huber
loss for robustness to bad readings. The classifier is a logistic regression on the forecast's margin
over the region's peak threshold. Each model is stored as one table row and applied with a join.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.functions.temperature import BASE_TEMP_C
from thermoload.models.solvers import fit_huber, fit_logistic

# The previous day's weather and day of week let the model isolate the persistent part of its demand.
CONDITION_FEATURES = (
    "1",
    "heating_degree_days",
    "cooling_degree_days",
    "is_weekend",
    f"greatest({BASE_TEMP_C} - temp_lag1, 0)",
    f"greatest(temp_lag1 - {BASE_TEMP_C}, 0)",
    "int(day_of_week <= 2)",
    f"greatest({BASE_TEMP_C} - temp_avg_7d, 0)",
    f"greatest(temp_avg_7d - {BASE_TEMP_C}, 0)",
)
# These can also contain bad readings, so they are clipped to percentiles of the training demand.
RECENT_DEMAND_FEATURES = ("demand_lag1", "demand_avg_7d")
USUAL_PERCENTILES = (2, 98)
HUBER_SHARE = 0.02
# Forecasts are floored at this fraction of the lower clipping bound.
FLOOR_SHARE = 0.1

MODEL_SCHEMA = (
    "region string, examples bigint, weights array<double>, usual_low_mwh double, "
    "usual_high_mwh double, threshold_mwh double, peak_intercept double, peak_slope double"
)


def train(
    examples: DataFrame, min_examples: int = 100, peak_percentile: int = 90
) -> DataFrame:
    """Train one model per region with at least ``min_examples``, given one example per date.

    A peak is demand above the nearest-rank ``peak_percentile`` of the region's training demand.
    """

    def fit_region(region_pdf: pd.DataFrame) -> pd.DataFrame:
        if len(region_pdf) < min_examples:
            return pd.DataFrame()
        region_pdf = region_pdf.sort_values("date")
        demand = region_pdf["target_demand"].to_numpy()
        low, high = np.percentile(demand, USUAL_PERCENTILES)
        recent_demand = (
            region_pdf[list(RECENT_DEMAND_FEATURES)].to_numpy().clip(low, high)
        )
        features = np.column_stack([np.stack(region_pdf["conditions"]), recent_demand])
        scale = HUBER_SHARE * np.median(demand)
        weights = fit_huber(features, demand, scale)

        threshold = np.sort(demand)[math.ceil(len(demand) * peak_percentile / 100) - 1]
        margins = np.column_stack(
            [np.ones(len(demand)), (features @ weights - threshold) / scale]
        )
        intercept, slope = fit_logistic(margins, demand > threshold)
        model = (
            len(region_pdf),
            weights,
            low,
            high,
            threshold,
            intercept,
            slope / scale,
        )
        return pd.DataFrame([(region_pdf["region"].iloc[0], *model)])

    conditions_sql = f"array({', '.join(CONDITION_FEATURES)}) AS conditions"
    inputs = examples.selectExpr(
        "region", "date", "target_demand", *RECENT_DEMAND_FEATURES, conditions_sql
    )
    return inputs.groupBy("region").applyInPandas(fit_region, MODEL_SCHEMA)


def predict(models: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``predicted_mwh``, ``threshold_mwh`` and ``peak_probability`` to the examples.

    Regions without a model are dropped. The ``target_demand`` column is not required.
    """
    clipped = [
        f"least(greatest({name}, usual_low_mwh), usual_high_mwh)"
        for name in RECENT_DEMAND_FEATURES
    ]
    forecast_sql = " + ".join(
        f"weights[{i}] * {term}"
        for i, term in enumerate([*CONDITION_FEATURES, *clipped])
    )
    logit_sql = "peak_intercept + peak_slope * (predicted_mwh - threshold_mwh)"
    return (
        examples.join(models, "region")
        .withColumn(
            "predicted_mwh",
            F.expr(f"greatest({forecast_sql}, {FLOOR_SHARE} * usual_low_mwh)"),
        )
        .withColumn("peak_probability", F.expr(f"1 / (1 + exp(-({logit_sql})))"))
        .select(*examples.columns, "predicted_mwh", "threshold_mwh", "peak_probability")
    )


def with_peak_labels(predictions: DataFrame) -> DataFrame:
    """Add ``is_peak``, which is true when actual demand exceeds the peak threshold."""
    return predictions.withColumn("is_peak", F.expr("target_demand > threshold_mwh"))


def score_forecasts(predictions: DataFrame) -> DataFrame:
    """Compute each region's mean absolute error for the forecast and for a persistence baseline."""
    return predictions.groupBy("region").agg(
        F.expr("count(*) AS days"),
        F.expr("avg(abs(predicted_mwh - target_demand)) AS mae_mwh"),
        F.expr("avg(abs(demand_lag1 - target_demand)) AS previous_value_mae_mwh"),
    )


def peak_auc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of the peak classifier, or None unless both classes are present."""
    labelled = predictions.selectExpr("peak_probability", "double(is_peak) AS label")
    if not labelled.selectExpr("min(label) < max(label)").first()[0]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="peak_probability", numBins=0
    )
    return evaluator.evaluate(labelled)
