"""Vocabulary mapping and embedding transfer based on token alignment pair counts."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Side = Literal["a_id", "b_id"]

_OPPOSITE_SIDE = {"a_id": "b_id", "b_id": "a_id"}


def compute_alignment_shares(pairs: DataFrame, side: Side = "a_id") -> DataFrame:
    """Compute each pair's `share` of the total count for its id on `side`, and flag the highest count as `best`.

    Shares sum to 1 per id, and all pairs tied for the highest count are flagged. Ids never linked in the corpus have
    no row. Each window partition is bounded by the size of the other vocabulary.
    """
    window = Window.partitionBy(side)
    count = F.col("documents")
    share = count / F.sum(count).over(window)
    is_best = count == F.max(count).over(window)
    return pairs.select(
        "a_id", "b_id", count, share.alias("share"), is_best.alias("best")
    )


def transfer_embeddings(
    pairs: DataFrame, embeddings: DataFrame, target_side: Side = "a_id"
) -> DataFrame:
    """Compute each target token's embedding as the mean of its aligned source embeddings, weighted by pair count.

    `embeddings` has `token_id` and `vector` columns for the source side; the result has the same columns for
    `target_side`. Use it to initialize a model's embeddings when switching tokenizers.

    Null ids, null vectors and null elements are ignored, and every row of a duplicate id contributes. Target ids
    with no aligned source embedding are omitted. Other columns are ignored.
    """
    source_embeddings = embeddings.select(
        F.col("token_id").alias(_OPPOSITE_SIDE[target_side]), "vector"
    )
    terms = pairs.select("a_id", "b_id", "documents").join(
        source_embeddings, _OPPOSITE_SIDE[target_side]
    )
    terms = terms.select(
        F.col(target_side).alias("token_id"),
        "documents",
        F.posexplode("vector").alias("place", "value"),
    )
    weighted_mean = F.expr(
        "sum(documents * double(value)) / sum(documents) FILTER (WHERE value IS NOT NULL) AS value"
    )
    vector = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    return (
        terms.groupBy("token_id", "place")
        .agg(weighted_mean)
        .groupBy("token_id")
        .agg(vector.alias("vector"))
    )
