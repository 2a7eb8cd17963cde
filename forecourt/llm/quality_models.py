"""Save and load trained quality models for reuse on other corpora, and evaluate score thresholds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm.factorization import FactorizationMachine
from forecourt.llm.quality_classifier import QualityModel
from forecourt.runtime.evaluation import create_literal_df, union_all
from forecourt.sources.commits import Commit, CommitFolder, publish
from forecourt.sources.layout import Table

_HEADER_TABLE = Table("quality_model", "bias double, metadata array<string>")
_SLOTS_TABLE = Table(
    "quality_model_slots", "slot bigint, weight float, factors array<float>"
)


def write_quality_model(
    spark: SparkSession, model: QualityModel, output_dir: str
) -> Commit:
    """Write the model as a new commit in `output_dir`, with one row per slot holding its weight and factors."""
    bias, weights, factors = model.machine
    factors_by_slot = pa.ListArray.from_arrays(
        np.arange(len(weights) + 1) * len(factors), factors.T.ravel()
    )
    slots = pa.table(
        {"slot": np.arange(len(weights)), "weight": weights, "factors": factors_by_slot}
    )
    header = create_literal_df(spark, [(bias, model.metadata)], _HEADER_TABLE.schema)
    return publish(
        spark,
        output_dir,
        {_HEADER_TABLE: header, _SLOTS_TABLE: spark.createDataFrame(slots)},
    )


def read_quality_model(spark: SparkSession, model_dir: str) -> QualityModel:
    """Read the latest model in `model_dir`. Its scores are bit-identical to those of the original model."""
    commit = CommitFolder(spark, model_dir).last_holding(_HEADER_TABLE)
    if commit is None:
        raise FileNotFoundError(f"there is no quality model at {model_dir}")
    header = commit.read(_HEADER_TABLE).first()
    slots = commit.read(_SLOTS_TABLE).toArrow().sort_by("slot")
    factors = (
        slots["factors"].combine_chunks().flatten().to_numpy().reshape(len(slots), -1)
    )
    machine = FactorizationMachine(
        header.bias, slots["weight"].to_numpy(), np.ascontiguousarray(factors.T)
    )
    return QualityModel(machine, tuple(header.metadata))


def threshold_report(
    scored: DataFrame, labels: DataFrame, steps: int = 100
) -> DataFrame:
    """Report the effect of filtering on `score >= threshold`, for thresholds from 0 to 1 in `steps` increments.

    `kept_docs` and `kept_share` cover all scored rows. `precision` and `recall` cover rows whose `doc_id` has a
    `quality` in `labels`, which should be held out from training. Ratios with a zero denominator are null.

    Thresholds are inclusive and null scores are excluded. Duplicate rows are each counted, null ids are
    unlabelled, and multiple labels for an id are averaged. Other columns are ignored. Scores are scanned once and
    pre-aggregated, so each id contributes at most one row per step to the label join, however often it repeats.
    """
    if steps < 1:
        raise ValueError("steps must be positive")
    # With floor, floating-point error could put a score equal to a threshold one step too low, e.g. 0.29 * 100.
    nearest_step = F.round(F.col("score") * steps).cast("bigint")
    step = (
        nearest_step - (F.col("score") < nearest_step / steps).cast("bigint")
    ).alias("step")
    counts_by_id = (
        scored.dropna(subset="score")
        .select("doc_id", step)
        .groupBy("doc_id", "step")
        .count()
    )
    mean_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    counts = counts_by_id.join(mean_labels, "doc_id", "left").selectExpr(
        "step",
        "count AS docs",
        "IF(label IS NULL, 0, count) AS labelled",
        "count * label AS good",
    )
    all_steps = scored.sparkSession.range(steps + 1, numPartitions=1).toDF("step")
    totals = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("docs", "labelled", "good")
    ]
    counts_by_step = union_all([counts, all_steps]).groupBy("step").agg(*totals)

    cumulative_window = Window.orderBy(F.desc("step"))
    global_window = Window.partitionBy()
    num_docs = F.sum("docs")
    num_labelled = F.sum("labelled")
    num_positive = F.sum("good")
    return counts_by_step.select(
        (F.col("step") / steps).alias("threshold"),
        num_docs.over(cumulative_window).alias("kept_docs"),
        F.try_divide(
            num_docs.over(cumulative_window), num_docs.over(global_window)
        ).alias("kept_share"),
        F.try_divide(
            num_positive.over(cumulative_window), num_labelled.over(cumulative_window)
        ).alias("precision"),
        F.try_divide(
            num_positive.over(cumulative_window), num_positive.over(global_window)
        ).alias("recall"),
    )
