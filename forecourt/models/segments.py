"""Cluster stations into pricing segments by price level, volatility and number of price updates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import number_array
from forecourt.operators.skew import join_summary
from forecourt.runtime.scratch import materialize, scratch_scope
from forecourt.sources.commits import Commit, publish
from forecourt.sources.store import open_store

FEATURES = ("price_level", "price_spread", "ln(price_count)")

# Standard deviations below these thresholds are floating-point noise and are treated as zero.
_MIN_SPREAD = 1e-4
_MIN_FEATURE_SPREAD = 1e-9
_STATIONS_PER_TASK = 100_000


@scratch_scope()
def segment_stations(
    spark: SparkSession, store_dir: str, output_dir: str, segments: int = 5
) -> Commit:
    """Write each station's pricing profile and segment to `stations`, and the centroids and sizes to `segments`."""
    profiles = materialize(
        build_pricing_profiles(open_store(spark, store_dir).prices())
    )
    stations = assign_segments(profiles, segments)
    centroids = stations.groupBy("segment").agg(
        F.count("*").alias("stations"),
        F.avg("price_level").alias("price_level"),
        F.avg("price_spread").alias("price_spread"),
        F.expr("avg(ln(price_count)) AS log_price_count"),
    )
    return publish(spark, output_dir, {"stations": stations, "segments": centroids})


def build_pricing_profiles(prices: DataFrame) -> DataFrame:
    """Return the count, mean and stddev of each station's prices, as percentages of the fuel's daily mean."""
    market_keys = ["fueltype", "price_day"]
    valid_prices = prices.filter("price > 0").withColumn(
        "price_day", F.to_date("lastupdated")
    )
    market_prices = valid_prices.groupBy(*market_keys).agg(
        F.avg("price").alias("market_price")
    )
    price_index = F.expr("100 * price / market_price")
    stddev = F.stddev_pop(price_index)
    return (
        join_summary(
            valid_prices,
            market_prices,
            market_keys,
            spread_by=["stationcode", "lastupdated"],
        )
        .groupBy("stationcode")
        .agg(
            F.count("*").alias("price_count"),
            F.avg(price_index).alias("price_level"),
            F.when(stddev >= _MIN_SPREAD, stddev).otherwise(0.0).alias("price_spread"),
        )
    )


def assign_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add a k-means `segment` to materialized profiles, numbered from 1 by ascending price level."""
    moments = profiles.selectExpr(
        "count(*)", *[f"struct(avg({name}), stddev_pop({name}))" for name in FEATURES]
    )
    count, *feature_stats = moments.first()
    if not count:
        return profiles.withColumn("segment", F.lit(1))
    standardised = [
        (
            F.round((F.expr(name) - mean) / stddev, 8)
            if stddev > _MIN_FEATURE_SPREAD
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    features = profiles.withColumn("features", array_to_vector(F.array(*standardised)))
    # Initial centroids are sampled by row position, so fix the partitioning and sort order for reproducibility.
    train_df = features.repartition(
        count // _STATIONS_PER_TASK + 4, "stationcode"
    ).sortWithinPartitions("stationcode")
    model = KMeans(k=num_segments, seed=1, maxIter=300, tol=1e-3).fit(train_df)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    ranks = number_array(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids], "int"
    )
    return model.transform(features).select(
        *profiles.columns, F.get(ranks, "prediction").alias("segment")
    )
