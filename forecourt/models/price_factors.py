"""Additive price model with fuel, date, brand, location and hour effects.

A price is modelled as the market level for its fuel and date, plus one effect each for company, suburb,
station and hour. Levels for dates without training data are linearly interpolated. Effects are fitted
sequentially on the residuals of the previous ones and shrunk towards zero for small samples. The model
is stored as a set of tables, so it scales with the number of stations just as the data does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.models.accuracy import compute_mean_absolute_errors
from forecourt.operators.skew import skew_join
from forecourt.plans.wide import dated_prices
from forecourt.runtime.scratch import materialize, scratch_scope
from forecourt.sources.commits import Commit, publish
from forecourt.sources.tables import read_tables

FACTORS = ("company", "suburb", "service_station_no", "price_hour")

# Training prices are clipped to within this fraction of their fuel's mean.
_MAX_RELATIVE_DEVIATION = 0.25
# Pseudo-count: each effect is fitted as if it had this many extra observations with zero residual.
_SHRINKAGE = 5


@scratch_scope()
def train_price_model(
    spark: SparkSession, input_dir: str, output_dir: str, hold_out_every: int = 5
) -> Commit:
    """Fit and save the price model, and write its `predictions` and `errors` for the holdout dates."""
    prices = dated_prices(
        *read_tables(spark, input_dir, "observations", "prices", "stations")
    ).dropna(subset="price")
    examples = materialize(
        prices.select("observation_no", *FACTORS, "fuel_code", "price_date", "price")
    )
    is_holdout = F.dayofmonth("price_date") % hold_out_every == 0
    model = publish(spark, output_dir, fit(examples.filter(~is_holdout)))
    predictions = materialize(
        predict(model, examples.filter(is_holdout)).drop(
            "company", "suburb", "price_hour"
        )
    )
    errors = compute_mean_absolute_errors(
        predictions, "price", "predicted_price", "baseline_price"
    )
    return publish(spark, output_dir, {"predictions": predictions, "errors": errors})


def fit(train_df: DataFrame) -> dict[str, DataFrame]:
    """Fit the model and return its tables, keyed by name."""
    fuel_stats = materialize(
        train_df.groupBy("fuel_code").agg(
            F.count("*").alias("fuel_prices"),
            F.avg("price").alias("fuel_mean"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        )
    )
    max_deviation = F.abs("fuel_mean") * _MAX_RELATIVE_DEVIATION
    clipped = _join(train_df, fuel_stats, "fuel_code").withColumn(
        "price",
        F.greatest(
            F.least("price", F.col("fuel_mean") + max_deviation),
            F.col("fuel_mean") - max_deviation,
        ),
    )
    levels = materialize(
        _interpolate(
            clipped.groupBy("fuel_code", "price_date").agg(
                F.avg("price").alias("level")
            )
        )
    )
    residuals = materialize(
        _join(
            clipped.withColumnRenamed("price_date", "level_date"),
            levels,
            "fuel_code",
            "level_date",
        )
        .groupBy(*FACTORS)
        .agg(F.count("*").alias("prices"), F.expr("sum(price - level) AS excess"))
    )
    tables = {"fuels": fuel_stats, "levels": levels}
    effect = F.expr(f"sum(excess) / (sum(prices) + {_SHRINKAGE}) AS effect")
    for factor in FACTORS:
        effects = tables[f"{factor}_effects"] = materialize(
            residuals.dropna(subset=factor).groupBy(factor).agg(effect)
        )
        residuals = skew_join(residuals, effects, [factor], "left", spread_by=FACTORS)
        residuals = residuals.withColumn(
            "excess", F.expr("excess - prices * coalesce(effect, 0)")
        ).drop("effect")
    return tables


def predict(model: Commit, examples: DataFrame) -> DataFrame:
    """Add the saved model's `predicted_price`, and the fuel's mean training price as `baseline_price`.

    Unseen factor values have zero effect. A model trained on no data returns no rows.
    """
    fuel_stats = model.read("fuels")
    global_mean = fuel_stats.selectExpr(
        "sum(fuel_prices * fuel_mean) / sum(fuel_prices)"
    ).first()[0]
    scored = _join(examples, fuel_stats, "fuel_code").withColumns(
        {
            "baseline_price": F.coalesce("fuel_mean", F.lit(global_mean)),
            "level_date": F.greatest(F.least("price_date", "last_date"), "first_date"),
        }
    )
    scored = _join(scored, model.read("levels"), "fuel_code", "level_date")
    scored = scored.withColumn("estimate", F.coalesce("level", "baseline_price"))
    for factor in FACTORS:
        scored = _join(scored, model.read(f"{factor}_effects"), factor)
        scored = scored.withColumn(
            "estimate", F.expr("estimate + coalesce(effect, 0)")
        ).drop("effect")
    # Round to four decimals to hide floating-point differences caused by summation order.
    predicted_price = F.round("estimate", 4).alias("predicted_price")
    return scored.select(*examples.columns, "baseline_price", predicted_price).dropna(
        subset="baseline_price"
    )


def _join(examples: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    return skew_join(examples, lookup, keys, "left", spread_by=["observation_no"])


def _interpolate(known_levels: DataFrame) -> DataFrame:
    """Linearly interpolate each fuel's level for every date from its first known date to its last."""
    fuel_window = Window.partitionBy("fuel_code").orderBy("price_date")
    intervals = known_levels.withColumns(
        {
            "days": F.coalesce(
                F.datediff(F.lead("price_date").over(fuel_window), "price_date"),
                F.lit(1),
            ),
            "rise": F.zeroifnull(F.lead("level").over(fuel_window) - F.col("level")),
        }
    )
    return intervals.withColumn(
        "step", F.explode(F.expr("sequence(0, days - 1)"))
    ).selectExpr(
        "fuel_code",
        "date_add(price_date, step) AS level_date",
        "level + rise * step / days AS level",
    )
