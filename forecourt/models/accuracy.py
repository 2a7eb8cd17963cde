"""Metrics for evaluating predictions against actual values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_mean_absolute_errors(
    predictions: DataFrame, actual_col: str, prediction_col: str, baseline_col: str
) -> DataFrame:
    """Return one row with the example count and the mean absolute errors of the model and the baseline."""
    return predictions.agg(
        F.count("*").alias("examples"),
        F.expr(f"avg(abs({prediction_col} - {actual_col})) AS model_error"),
        F.expr(f"avg(abs({baseline_col} - {actual_col})) AS baseline_error"),
    )
