"""Train the demand forecaster on one year and evaluate it on the next."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.models import forecasting
from thermoload.operators.analysis import forecast_examples
from thermoload.operators.quality import STUDY_START
from thermoload.runtime import files
from thermoload.runtime.scratch import materialize
from thermoload.sinks.tables import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """Saved models and their predictions for the held-out year."""

    target: str
    models: DataFrame
    predictions: DataFrame

    def report_errors(self) -> DataFrame:
        """Save and return held-out errors per region for the model and previous-value baseline."""
        report = StoredTable(self.models.sparkSession, f"{self.target}/forecast_errors")
        report.replace(forecasting.score_forecasts(self.predictions))
        log.info("Held-out forecast errors are at %s", report.path)
        return report.read()

    def report_peak_auc(self) -> float | None:
        """Save and return the held-out ROC AUC of the peak warnings."""
        auc = forecasting.peak_auc(self.predictions)
        files.write_note(
            self.models.sparkSession, f"{self.target}/peak_auc.json", {"auc": auc}
        )
        log.info("Held-out area under the ROC curve of the peak warnings: %s", auc)
        return auc


def train_forecaster(joined_df: DataFrame, year: int, target: str) -> TrainingResult:
    """Fit on ``year`` of the analytical table and save the models to ``target/models``.

    The following year is predicted with the reloaded models, matching the inference path.
    """
    examples_df = materialize(forecast_examples(joined_df, dt.date(year, 1, 1)))
    model_table = StoredTable(joined_df.sparkSession, f"{target}/models")
    model_table.replace(forecasting.train(examples_df.filter(F.year("date") == year)))
    models_df = model_table.read()
    predictions_df = forecasting.predict(
        models_df, examples_df.filter(F.year("date") == year + 1)
    )
    return TrainingResult(
        target, models_df, forecasting.with_peak_labels(predictions_df)
    )


def predict_with_stored_models(
    joined_df: DataFrame, target: str, start: dt.date
) -> DataFrame:
    """Predict from ``start`` onward with the models :func:`train_forecaster` saved at ``target``."""
    models_df = StoredTable(joined_df.sparkSession, f"{target}/models").read()
    examples_df = forecast_examples(joined_df, STUDY_START).filter(
        F.col("date") >= start
    )
    return forecasting.predict(models_df, examples_df)
