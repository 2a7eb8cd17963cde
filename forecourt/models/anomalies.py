"""Anomaly detection for feed prices that pass range validation but are probably errors.

Baselines come from the store's price history, using the median and interquartile range, which are robust to
errors in the store itself. Each series baseline is shrunk towards its brand's baseline for that fuel, which is
in turn shrunk towards the fuel's baseline. The less history a group has, the stronger the shrinkage.
"""

from __future__ import annotations

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.archive import valid_prices
from forecourt.operators.skew import skew_join
from forecourt.runtime.scratch import materialize, scratch_scope
from forecourt.schemas import PRICE_COLUMNS
from forecourt.sources.commits import Commit, publish
from forecourt.sources.store import open_store
from forecourt.sources.tables import read_table

# Grouping keys for each baseline level, most specific first.
BASELINE_GROUP_KEYS = {
    "series": ["stationcode", "fuel"],
    "brand": ["brand", "fuel"],
    "fuel": ["fuel"],
}

# The parent group's prior carries the weight of this many observations in the child group.
_PRIOR_WEIGHT = 2
# Even a station that never changed its price may move it by a few per cent.
_MIN_SPREAD = 0.03
# The interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349


@scratch_scope()
def score_anomalies(
    spark: SparkSession,
    as_of: datetime,
    input_dir: str,
    store_dir: str,
    output_dir: str,
    threshold: float = 6.0,
) -> Commit:
    """Fit and publish baselines from all prices up to `as_of`, then write `scores` for the valid raw prices."""
    store = open_store(spark, store_dir)
    brands = store.stations().selectExpr("code AS stationcode", "brand")
    history = _with_normalized_fuel(store.prices_until(as_of))
    model = publish(spark, output_dir, fit(history, brands))
    prices = materialize(
        _with_normalized_fuel(
            valid_prices(read_table(spark, input_dir, "feed_messages"))
        )
    )
    prices_with_brand = skew_join(
        prices, brands, ["stationcode"], "left", spread_by=["seq"]
    )
    return publish(
        spark, output_dir, {"scores": score(prices_with_brand, model, threshold)}
    )


def fit(history: DataFrame, brands: DataFrame) -> dict[str, DataFrame]:
    """Build a baseline table per level with each group's count (`prices`), median (`usual_price`) and log-scale `spread`.

    Only series baselines are fitted on the prices directly. Broader groups use the median of their series' medians
    and combine the between-series and within-series spread.
    """
    positive_prices = history.filter("price > 0")
    series_stats = positive_prices.groupBy(*BASELINE_GROUP_KEYS["series"]).agg(
        F.count("*").alias("prices"), *_median_and_spread("price")
    )
    series_stats = materialize(series_stats.join(brands, "stationcode", "left"))
    tables = {}
    for level, keys in BASELINE_GROUP_KEYS.items():
        groups = series_stats.dropna(subset=keys).groupBy(*keys)
        group_stats = groups.agg(
            F.sum("prices").alias("prices"),
            F.avg("spread").alias("within"),
            *_median_and_spread("usual_price"),
        )
        spread = F.greatest(F.hypot("spread", "within"), F.lit(_MIN_SPREAD)).alias(
            "spread"
        )
        tables[f"usual_by_{level}"] = group_stats.select(
            *keys, "prices", "usual_price", spread
        )
    return tables


def score(prices: DataFrame, model: Commit, threshold: float) -> DataFrame:
    """Score each price by its log distance from the baseline in units of spread, and label anomalies with a likely cause.

    An anomaly that falls within the threshold when scaled by a power of ten is a `decimal_slip` and gets a
    `suggested_price`. Prices for fuels with no history have a null score and are not flagged. `basis` is the most
    specific baseline level that has history.
    """
    for level, keys in BASELINE_GROUP_KEYS.items():
        baseline_struct = F.struct(
            F.lit(level).alias("basis"), "prices", "usual_price", "spread"
        ).alias(f"by_{level}")
        baselines = model.read(f"usual_by_{level}").select(*keys, baseline_struct)
        prices = skew_join(prices, baselines, keys, "left", spread_by=["seq"])
    prices = prices.withColumn("usual", F.col("by_fuel"))
    for level in ("brand", "series"):
        prices = prices.withColumn(
            "usual", _shrink_towards_prior(F.col(f"by_{level}"), F.col("usual"))
        )
    cause_sql = f"""CASE
        WHEN NOT is_anomaly THEN NULL
        WHEN price = 0 THEN 'zero_price'
        WHEN abs(ln(shifted / usual_price)) / spread <= {threshold} THEN 'decimal_slip'
        WHEN price > usual_price THEN 'too_high'
        ELSE 'too_low'
    END"""
    return (
        prices.select("seq", *PRICE_COLUMNS, "usual.*")
        .withColumn("ratio", F.expr("greatest(price, usual_price / 1e6) / usual_price"))
        .withColumn("score", F.expr("abs(ln(ratio)) / spread"))
        .withColumn("shifted", F.expr("round(price / pow(10, round(log10(ratio))), 6)"))
        .withColumn("is_anomaly", F.coalesce(F.col("score") > threshold, F.lit(False)))
        .withColumn("cause", F.expr(cause_sql))
        .withColumn(
            "suggested_price", F.expr("IF(cause = 'decimal_slip', shifted, NULL)")
        )
        .drop("spread", "ratio", "shifted")
    )


def _shrink_towards_prior(baseline: Column, prior: Column) -> Column:
    """Mix a group's log-price distribution with its prior. Disagreement widens the spread, so sparse groups flag less."""
    weight = baseline["prices"] / (baseline["prices"] + _PRIOR_WEIGHT)
    log_ratio = F.ln(baseline["usual_price"] / prior["usual_price"])
    variance = weight * baseline["spread"] ** 2 + (1 - weight) * (
        prior["spread"] ** 2 + weight * log_ratio**2
    )
    expected_price = prior["usual_price"] * F.exp(weight * log_ratio)
    mixture = baseline.withField("usual_price", expected_price).withField(
        "spread", F.sqrt(variance)
    )
    return F.when(baseline.isNull(), prior).otherwise(mixture)


def _median_and_spread(column: str) -> list[Column]:
    quartiles = F.percentile_approx(column, [0.25, 0.5, 0.75], 1000)
    return [
        quartiles[1].alias("usual_price"),
        (F.ln(quartiles[2] / quartiles[0]) / _STANDARD_NORMAL_IQR).alias("spread"),
    ]


def _with_normalized_fuel(prices: DataFrame) -> DataFrame:
    # Trim and uppercase the fuel type so formatting variants share the same baseline.
    return prices.withColumn(
        "fuel", F.translate(F.trim("fueltype"), ascii_lowercase, ascii_uppercase)
    )
