"""Forecast the next daily closing price of each series.

A station's price tracks the market level for its fuel with a slowly changing premium. The forecast therefore
starts from a base estimate (`anchor`): the previous market level plus the series' rolling mean premium. A linear
regression predicts the residual from market momentum and the previous premium's deviation from that rolling mean.
All features use only dates before the forecast date.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.models.accuracy import compute_mean_absolute_errors
from forecourt.operators.keyed import last_per_key
from forecourt.operators.quantiles import summarise, value_counts
from forecourt.operators.skew import join_summary
from forecourt.runtime.scratch import materialize, scratch_scope
from forecourt.schemas import PRICE_COLUMNS, SERIES_KEY
from forecourt.sources.commits import Commit, publish
from forecourt.sources.store import open_store

FEATURES = ["momentum", "last_offset"]

# Number of closing prices in the rolling mean premium.
_LOOKBACK = 20
# Changes or premiums beyond this fraction of the market level are treated as data errors.
_MAX_RELATIVE_CHANGE = 0.15


@scratch_scope()
def forecast_closing_prices(
    spark: SparkSession, store_dir: str, output_dir: str, first_day: date
) -> Commit:
    """Fit and save the model on the dates before `first_day`, and write `forecasts` and `errors` for the rest."""
    features = materialize(
        build_forecast_features(open_store(spark, store_dir).prices())
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    commit = publish(
        spark,
        output_dir,
        {"model": _fit(features.filter(F.col("price_day") < first_day), assembler)},
    )

    model = LinearRegressionModel.load(f"{commit.path}/model")
    forecasts = model.transform(
        assembler.transform(features.filter(F.col("price_day") >= first_day))
    ).selectExpr(
        *SERIES_KEY,
        "price_day",
        "closing_price",
        "previous_price",
        "round(anchor + prediction, 4) AS forecast_price",
    )
    errors = compute_mean_absolute_errors(
        forecasts, "closing_price", "forecast_price", "previous_price"
    )
    return publish(spark, output_dir, {"forecasts": forecasts, "errors": errors})


def closing_prices(prices: DataFrame) -> DataFrame:
    """Return the latest non-null price for each series and date."""
    dated = (
        prices.select(*PRICE_COLUMNS)
        .dropna(subset="price")
        .withColumn("price_day", F.to_date("lastupdated"))
    )
    latest = last_per_key(dated, [*SERIES_KEY, "price_day"], ["lastupdated"])
    return latest.selectExpr(*SERIES_KEY, "price_day", "price AS closing_price")


def build_forecast_features(prices: DataFrame) -> DataFrame:
    """Return closing prices with `previous_price`, `anchor` and `FEATURES`, excluding each series' first row."""
    daily_closes = materialize(closing_prices(prices))
    market_keys = ["fueltype", "price_day"]
    # Both windows have one row per date, so partition size is bounded by the number of dates.
    market_window = Window.partitionBy("fueltype").orderBy("price_day")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("price_day")
    market_levels = (
        summarise(
            materialize(value_counts(daily_closes, market_keys, "closing_price")),
            market_keys,
        )
        .selectExpr(*market_keys, "(q1 + 2 * q2 + q3) / 4 AS level")
        .withColumns(
            {f"level_{lag}": F.lag("level", lag).over(market_window) for lag in (1, 2)}
        )
    )
    premium = F.expr(
        f"IF({_within_change_limit_sql('closing_price - level', 'level')}, closing_price - level, NULL)"
    )
    return (
        join_summary(
            daily_closes, market_levels, market_keys, spread_by=["stationcode"]
        )
        .withColumns(
            {
                "previous_price": F.lag("closing_price").over(series_window),
                "last_premium": F.lag(premium).over(series_window),
                "usual_premium": F.avg(premium).over(
                    series_window.rowsBetween(-_LOOKBACK, -1)
                ),
            }
        )
        .dropna(subset="previous_price")
        .selectExpr(
            *SERIES_KEY,
            "price_day",
            "closing_price",
            "previous_price",
            "coalesce(level_1 + usual_premium, previous_price) AS anchor",
            f"IF({_within_change_limit_sql('level_1 - level_2', 'level_1')}, level_1 - level_2, 0) AS momentum",
            "coalesce(last_premium - usual_premium, 0) AS last_offset",
        )
    )


def _within_change_limit_sql(difference: str, level: str) -> str:
    return f"abs({difference}) <= {_MAX_RELATIVE_CHANGE} * abs({level})"


def _fit(train_df: DataFrame, assembler: VectorAssembler) -> LinearRegressionModel:
    inliers = train_df.filter(
        _within_change_limit_sql("closing_price - anchor", "anchor")
    )
    labelled = inliers.selectExpr(*FEATURES, "closing_price - anchor AS label")
    # Add an all-zero row so that an empty training set yields a model that predicts no correction to the anchor.
    zero_row = train_df.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(0.0) for _ in labelled.columns]
    )
    return LinearRegression(solver="normal", regParam=1e-3).fit(
        assembler.transform(labelled.union(zero_row))
    )
