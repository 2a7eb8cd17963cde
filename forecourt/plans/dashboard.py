"""Dashboard metrics for the last 30 days and for today.

Every panel is derived from two price aggregates: one row per date and fuel, and one row per series.
Both come from a single scan of the prices, `aggregate_station_days`, and can be updated incrementally
without rescanning the whole period.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.labels import label, money
from forecourt.functions.numbers import double_to_ordinal
from forecourt.functions.times import epoch_micros, feed_time_text
from forecourt.operators.keyed import last_per_key
from forecourt.operators.ordered import number_rows
from forecourt.operators.reshape import fill_missing_dates
from forecourt.operators.skew import skew_join
from forecourt.runtime.evaluation import union_all
from forecourt.schemas import COORDINATES, STATION_COLUMNS
from forecourt.sources.store import Store

PERIOD_DAYS = 30
PANELS = ("daily", "today", "fuel")
STATION_DAY_KEYS = ["code", "fueltype", "price_day"]
TOTAL_COLUMNS = ["price_rows", "priced_rows", "price_total"]

_SERIES_KEYS = ["code", "fueltype"]


def period_start(as_of: datetime) -> datetime:
    """Return the exclusive lower bound of the reporting period."""
    return datetime.combine(as_of.date(), time.min) - timedelta(days=PERIOD_DAYS)


def to_combined_schema(prices: DataFrame) -> DataFrame:
    """Map stored prices to the column names of the combined record schema."""
    return prices.selectExpr("stationcode AS code", "fueltype", "price", "lastupdated")


def join_stations(prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner join prices to `stations` on the station code."""
    return skew_join(prices, stations, ["code"], spread_by=["fueltype", "lastupdated"])


def recent_prices(store: Store, as_of: datetime) -> DataFrame:
    """Load the period's prices, including those from unknown stations."""
    return to_combined_schema(store.prices_after(period_start(as_of)))


def period_prices(store: Store, as_of: datetime) -> DataFrame:
    """Load the period's prices for known stations."""
    return join_stations(recent_prices(store, as_of), store.stations().select("code"))


def price_history(store: Store, as_of: datetime) -> DataFrame:
    """Return the period's prices with station details, numbered by code, fuel and descending timestamp."""
    # Join station details after sorting so that the sort only shuffles narrow rows.
    numbered = number_rows(
        period_prices(store, as_of),
        "row_no",
        ["code", "fueltype", F.desc("lastupdated")],
    )
    time_text = feed_time_text(F.col("lastupdated")).alias("lastupdated_text")
    return join_stations(numbered, store.stations()).select(
        "row_no", "fueltype", "price", "lastupdated", time_text, *STATION_COLUMNS
    )


def aggregate_station_days(
    prices: DataFrame, onto: DataFrame | None = None, day: str = "to_date(lastupdated)"
) -> DataFrame:
    """Compute the row count, non-null price count, and total, lowest and latest price per series and `price_day`.

    `low_time` is the latest timestamp of the lowest price. If `onto` is given, the prices are merged into those
    aggregates, which must not already include them. All aggregates are fixed-width, which allows a hash
    aggregation with a single shuffle.
    """
    rows = prices.selectExpr(
        *_SERIES_KEYS,
        f"{day} AS price_day",
        "1L AS price_rows",
        "bigint(price IS NOT NULL) AS priced_rows",
        "price AS price_total",
        "price AS low_price",
        "lastupdated AS low_time",
        "price",
        "lastupdated",
    )
    # Encode (price ascending, timestamp descending) as a single numeric sort key.
    sort_key = double_to_ordinal("low_price").cast(
        "decimal(19)"
    ) * 10**18 - epoch_micros(F.col("low_time"))
    return (
        (rows if onto is None else rows.unionByName(onto))
        .withColumn("order", sort_key)
        .groupBy(*STATION_DAY_KEYS)
        .agg(
            *[F.expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS],
            F.expr("min(low_price) AS low_price"),
            F.expr("min_by(low_time, order) AS low_time"),
            F.expr("max_by(price, lastupdated) AS price"),
            F.expr("max(lastupdated) AS lastupdated"),
        )
    )


def load_station_days(
    store: Store, as_of: datetime, day: str = "to_date(lastupdated)"
) -> DataFrame:
    """Load the period's prices as station-day aggregates, for known stations only."""
    return aggregate_station_days(recent_prices(store, as_of), day=day).join(
        store.stations().select("code"), "code"
    )


def cheapest_offer() -> Column:
    """Return a station-day's lowest price as `cheapest`, a struct that sorts the best offer first."""
    return _offer_struct(F.col("low_price"), F.col("low_time")).alias("cheapest")


def day_figures(days: DataFrame) -> DataFrame:
    """Roll up station-day aggregates by `price_day` and fuel, adding a `stations` count."""
    return days.groupBy("price_day", "fueltype").agg(
        *[F.sum(name).alias(name) for name in TOTAL_COLUMNS],
        F.min(cheapest_offer()).alias("cheapest"),
        F.count("*").alias("stations"),
    )


def station_counts(days: DataFrame, today: date, *figures: Column) -> DataFrame:
    """Return one row per station in `days`; sum `period_stations` and `today_stations` for distinct counts."""
    count_exprs = (
        "1L AS period_stations",
        f"bigint(bool_or(price_day = DATE '{today}')) AS today_stations",
    )
    return days.groupBy("code").agg(*map(F.expr, count_exprs), *figures).drop("code")


def latest_prices_for_stations(
    prices: DataFrame, stations: DataFrame, today: date
) -> DataFrame:
    """Apply `latest_per_series` to prices or station-day aggregates, and inner join the stations' coordinates."""
    series = latest_per_series(
        prices.select(*_SERIES_KEYS, "price", "lastupdated"), today
    )
    return series.join(stations.select("code", *COORDINATES), "code")


def latest_per_series(prices: DataFrame, today: date) -> DataFrame:
    """Return the latest row per series, even if its price is null, with a `reported_today` flag."""
    order_by = [name for name in ("lastupdated", "seq") if name in prices.columns]
    return last_per_key(
        prices,
        _SERIES_KEYS,
        order_by,
        reported_today=F.bool_or(F.to_date("lastupdated") == today),
    )


def load_latest_series(store: Store, as_of: datetime) -> DataFrame:
    """Load the period's latest row per series, with station coordinates."""
    return latest_prices_for_stations(
        recent_prices(store, as_of), store.stations(), as_of.date()
    )


def merge_series(*dfs: DataFrame) -> DataFrame:
    """Merge `latest_per_series` results, breaking timestamp ties by highest `seq` (nulls rank lowest)."""
    rows = union_all(dfs).withColumnRenamed("reported_today", "_today")
    return last_per_key(
        rows, _SERIES_KEYS, ["lastupdated", "seq"], reported_today=F.bool_or("_today")
    ).drop("_today")


def key_figures(days: DataFrame, stations: DataFrame, today: date) -> DataFrame:
    """Return `period` and `today` rows of counts, mean and cheapest price, from daily stats and `station_counts`."""
    metric_columns = [*TOTAL_COLUMNS, "cheapest"]
    spans = days.selectExpr(
        *[f"{name} AS period_{name}" for name in metric_columns],
        *[
            f"IF(price_day = DATE '{today}', {name}, NULL) AS today_{name}"
            for name in metric_columns
        ],
    )
    return _aggregate_kpis(union_all([spans, stations]))


def compute_store_kpis(store: Store, as_of: datetime) -> DataFrame:
    """Compute only the KPIs, in a single scan of the period. All dates other than today are grouped together."""
    today = as_of.date()
    station_days = load_station_days(
        store, as_of, f"IF(to_date(lastupdated) = DATE '{today}', DATE '{today}', NULL)"
    )
    agg_funcs = {**dict.fromkeys(TOTAL_COLUMNS, "sum"), "cheapest": "min"}
    agg_exprs = [
        F.expr(f"{agg_func}({name}) FILTER (WHERE {condition}) AS {span}_{name}")
        for span, condition in (("period", "true"), ("today", "price_day IS NOT NULL"))
        for name, agg_func in agg_funcs.items()
    ]
    return _aggregate_kpis(
        station_counts(station_days.select("*", cheapest_offer()), today, *agg_exprs)
    )


def build_panels(days: DataFrame, today: date) -> dict[str, DataFrame]:
    """Compute each fuel's row count, mean price and share of rows per date, for today, and for the whole period."""
    period_totals = days.groupBy(F.lit(today).alias("price_day"), "fueltype").agg(
        *[F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    )
    panel_inputs = dict(
        zip(PANELS, (days, days.filter(F.col("price_day") == today), period_totals))
    )
    stats = union_all(
        rows.withColumn("panel", F.lit(name)) for name, rows in panel_inputs.items()
    ).selectExpr(
        "panel",
        "price_day",
        "fueltype",
        "price_rows",
        "try_divide(price_total, priced_rows) AS avg_price",
        "100D * price_rows / sum(price_rows) OVER (PARTITION BY panel, price_day) AS share_pct",
    )
    return {name: stats.filter(F.col("panel") == name) for name in PANELS}


def select_fuels(rows: DataFrame, fuels: Sequence[str] | None) -> DataFrame:
    """Filter rows by fuel type. `None` keeps all rows; an empty sequence keeps none."""
    return rows if fuels is None else rows.filter(F.col("fueltype").isin(list(fuels)))


def trend_grid(days: DataFrame) -> DataFrame:
    """Build a date-by-fuel grid of mean prices from materialized daily stats, with nulls for gaps.

    Only dates and fuels with at least one price are included.
    """
    means = days.filter("priced_rows > 0").selectExpr(
        "price_day", "fueltype", "price_total / priced_rows AS avg_price"
    )
    return fill_missing_dates(means, "price_day", "fueltype", "avg_price")


def price_aggregates() -> list[Column]:
    """Return price aggregate expressions whose results can be merged across groups."""
    return [
        F.count("*").alias("price_rows"),
        F.count("price").alias("priced_rows"),
        F.sum("price").alias("price_total"),
        F.min(_offer_struct(F.col("price"), F.col("lastupdated"))).alias("cheapest"),
    ]


def _aggregate_kpis(partial_aggregates: DataFrame) -> DataFrame:
    def build_span_sql(name: str) -> str:
        return f"""struct(
            '{name}' AS span,
            coalesce(sum({name}_price_rows), 0) AS price_rows,
            coalesce(sum({name}_stations), 0) AS stations_reporting,
            try_divide(sum({name}_price_total), sum({name}_priced_rows)) AS avg_price,
            min({name}_cheapest) AS cheapest
        )"""

    spans = partial_aggregates.selectExpr(
        f"array({build_span_sql('period')}, {build_span_sql('today')}) AS spans"
    )
    cheapest = {
        f"cheapest_{name}": F.col(f"cheapest.{name}")
        for name in ("price", "code", "fueltype", "time")
    }
    captions = {
        "avg_caption": label("$", money(F.col("avg_price")), "/L"),
        "cheapest_caption": label(
            "$",
            money(cheapest["cheapest_price"]),
            "/L - ",
            cheapest["cheapest_fueltype"],
        ),
    }
    return (
        spans.select(F.inline("spans"))
        .withColumns({**cheapest, **captions})
        .drop("cheapest")
    )


def _offer_struct(price: Column, updated_at: Column) -> Column:
    """Build a struct that sorts by lowest price, breaking ties by code, fuel and then latest timestamp."""
    age = -epoch_micros(updated_at)
    return F.when(
        price.isNotNull(),
        F.struct(
            price.alias("price"),
            *_SERIES_KEYS,
            age.alias("age"),
            updated_at.alias("time"),
        ),
    )
