"""Estimate each suburb's price level, controlling for fuel mix and observation dates.

The model is price = intercept + suburb effect + fuel effect + date effect, fitted by ridge regression with
an L2 penalty of 1 on the effects. The number of suburbs grows with the data, but their effects have a closed
form given the other parameters. Eliminating them leaves a linear system with one term per fuel code and one
per date, which is solved by the conjugate gradient method. Each iteration makes one pass over the suburbs and
the (fuel, date) pairs, which both stay distributed, and collects one value per term.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import number_array
from forecourt.operators.skew import skew_join
from forecourt.runtime.evaluation import create_empty_df
from forecourt.runtime.scratch import materialize, materialize_all

_RESULT_SCHEMA = (
    "suburb string, price_count bigint, avg_price double, adjusted_price double"
)
_TOLERANCE = 1e-10
# The sum of the term effects over a suburb's rows.
_TERM_EFFECTS_SQL = (
    "aggregate(terms, 0D, (so_far, entry) -> so_far + entry.uses * effects[entry.term])"
)


def adjusted_prices(df: DataFrame) -> DataFrame:
    """Aggregate dated prices to each suburb's count, mean and adjusted price (global mean plus suburb effect)."""
    totals = materialize(
        df.dropna(subset=["suburb", "price"])
        .groupBy("suburb", "fuel_code", F.unix_date("price_date").alias("day"))
        .agg(F.count("*").alias("n"), F.sum("price").alias("total"))
    )
    term_totals = totals.groupingSets([["fuel_code"], ["day"]], "fuel_code", "day").agg(
        (F.grouping("day") == 1).alias("is_fuel"),
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
    )
    terms = term_totals.toArrow()
    if not terms.num_rows:
        return create_empty_df(df.sparkSession, _RESULT_SCHEMA)

    counts = terms["n"].to_numpy()
    global_mean = float(terms["total"].to_numpy().sum() / counts.sum())
    term_ids = df.sparkSession.createDataFrame(
        terms.append_column("term", [np.arange(len(terms), dtype=np.int32)])
    )
    totals = _with_term_ids(totals, term_ids)
    pairs = totals.groupBy("fuel", "date").agg(F.sum("n").alias("n"))
    suburbs, pairs = materialize_all(_aggregate_by_suburb(totals, global_mean), pairs)

    intercept, effects = _fit_terms(suburbs, pairs, terms["is_fuel"].to_numpy(), counts)
    return suburbs.withColumn("effects", number_array(effects.tolist())).selectExpr(
        "suburb",
        "n AS price_count",
        "total / n AS avg_price",
        f"{global_mean}D + (excess - n * {intercept}D - {_TERM_EFFECTS_SQL}) / (n + 1) AS adjusted_price",
    )


def _with_term_ids(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Add each row's term IDs as the `fuel` and `date` columns."""
    fuels = terms.filter("is_fuel").selectExpr("fuel_code", "term AS fuel")
    dates = terms.filter("NOT is_fuel").selectExpr("day", "term AS date")
    return skew_join(
        skew_join(df, fuels, ["fuel_code"], spread_by=["suburb"]),
        dates,
        ["day"],
        spread_by=["suburb"],
    )


def _aggregate_by_suburb(totals: DataFrame, global_mean: float) -> DataFrame:
    """Return each suburb's row count, price total and `excess` over the global mean, plus count and excess per term."""
    # Each row is exploded into a fuel term and a date term, so the suburb sums count it twice.
    return (
        totals.withColumn("term", F.explode(F.array("fuel", "date")))
        .groupBy("suburb", "term")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .groupBy("suburb")
        .agg(
            F.expr("sum(n) DIV 2 AS n"),
            F.expr("sum(total) / 2 AS total"),
            F.expr(
                f"collect_list(struct(term, n AS uses, total - n * {global_mean}D AS own_excess)) AS terms"
            ),
        )
        .withColumn("excess", F.col("total") - F.col("n") * global_mean)
    )


def _fit_terms(
    suburbs: DataFrame, pairs: DataFrame, is_fuel: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Solve the normal equations for the intercept and term effects, with the suburb effects eliminated."""

    def sum_by_term(df: DataFrame, *exprs: str) -> list[np.ndarray]:
        sums = (
            df.selectExpr("*", "inline(terms)")
            .groupBy("term")
            .agg(*[F.sum(F.expr(expr)) for expr in exprs])
        )
        term_ids, *totals = (column.to_numpy() for column in sums.toArrow().columns)
        return [np.bincount(term_ids, total, len(counts)) for total in totals]

    pivot, intercept_rhs = suburbs.selectExpr(
        "sum(n / (n + 1))", "sum(excess / (n + 1))"
    ).first()
    coupling, term_rhs = sum_by_term(
        suburbs, "uses / (n + 1)", "own_excess - uses * excess / (n + 1)"
    )
    # The system matrix is a weighted sum of outer products: each (fuel, date) pair adds one, each suburb subtracts one.
    pair_terms_sql = "transform(array(fuel, date), term -> named_struct('term', term, 'uses', 1L, 'own_excess', 0D))"
    factors = suburbs.selectExpr("-1 / (n + 1) AS weight", "terms").union(
        pairs.selectExpr("n", pair_terms_sql)
    )

    def matvec(effects: np.ndarray) -> np.ndarray:
        df = factors.withColumn("effects", number_array(effects.tolist()))
        (product,) = sum_by_term(
            df.selectExpr(f"weight * {_TERM_EFFECTS_SQL} AS pull", "terms"),
            "pull * uses",
        )
        return product + effects - coupling * (coupling @ effects) / pivot

    def precondition(residual: np.ndarray) -> np.ndarray:
        # The intercept is unpenalized, so the optimal fuel effects sum to zero, as do the date effects.
        scaled = residual / (counts + 1)
        return scaled - np.where(
            is_fuel, scaled[is_fuel].mean(), scaled[~is_fuel].mean()
        )

    rhs = term_rhs - coupling * intercept_rhs / pivot
    effects = _conjugate_gradients(matvec, precondition, rhs)
    return float((intercept_rhs - coupling @ effects) / pivot), effects


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    precondition: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
) -> np.ndarray:
    solution, residual = np.zeros_like(rhs), rhs
    preconditioned = direction = precondition(residual)
    tolerance = _TOLERANCE * max(np.abs(preconditioned).max(), 1.0)
    for _ in range(10 * len(rhs)):
        if np.abs(preconditioned).max() <= tolerance:
            return solution
        product = matvec(direction)
        rho = residual @ preconditioned
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        direction = preconditioned + direction * (residual @ preconditioned) / rho
    raise ArithmeticError("the fit of the suburb levels did not converge")
