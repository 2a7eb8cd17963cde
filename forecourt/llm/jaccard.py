"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Count shingle frequencies across the corpus. Prune sets with too many unshared shingles to match any other
   set, and deduplicate identical sets.
2. Group similar sets and build a matrix that maps each token to the groups containing it. Only each set's
   rarest tokens are indexed (prefix filtering), since two matching sets always share one of them.
3. Probe the matrix with each set's prefix to find candidate groups. A set's overlap with a group's token union
   is an upper bound on its overlap with any member, so only groups that pass this bound are verified.
4. Compute connected components over the matching pairs.

The grouping affects only performance, never the result.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.support.arrays import (
    argsort_hashes,
    mix,
    lengths_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    find_run_offsets,
    sum_by_group,
    to_blobs,
    to_lists,
)
from forecourt.llm.support.blocks import (
    BLOCK_BYTES,
    CorpusAggregator,
    BlockEntries,
    KeyTotals,
    choose_block_count,
    stage,
    measure_corpus_size,
    assign_blocks,
)
from forecourt.llm.support.overlaps import OverlapIndex
from forecourt.llm.support.words import NON_BLANKS, ngram_hashes, tokenize_words
from forecourt.operators.components import connected_components
from forecourt.operators.keyed import top_per_key
from forecourt.operators.skew import join_summary, skew_join
from forecourt.runtime.scratch import materialize

_PROFILE_SCHEMA = (
    "doc_id bigint, size bigint, fingerprint binary, group bigint, tokens array<bigint>"
)
_BYTES_PER_WORD = 6
_PIVOT_SAMPLES = 8
# A few large sets can also make a group skewed.
_SKEWED_GROUP_TILES = 4
_LARGE_CLUSTER_SHARE = 1 / 8


def jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    crowd: int = 256,
    tile_tokens: int = 1 << 17,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find connected components of documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words yields
    one shingle. Shingles are compared by 64-bit hash. Returns `doc_id`, `n_shingles` and `component_id` (the
    smallest ID in the component) for each input row. No matches are lost to capping or sampling.

    `crowd`, `tile_tokens` and `block_bytes` affect only performance. In groups of more than `crowd` sets, those
    already known to be connected are not compared. Each task verifies `tile_tokens` tokens of a group at a time.

    Null texts and texts without words have no shingles and match nothing. Long texts are not truncated. The
    threshold is inclusive. Rows with the same ID are treated as one node and get the same component.
    Rows with a null ID match nothing and get a null component. Empty input returns no rows. Columns other
    than `doc_id` and `text` are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must lie in (0, 1], and shingle_words be positive")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    corpus_size = measure_corpus_size(docs)
    profiles = stage(
        CorpusAggregator(
            np.add, np.uint32, corpus_size.total // _BYTES_PER_WORD, exact=False
        ).apply(
            assign_blocks(
                docs,
                choose_block_count(docs, corpus_size.total, block_bytes),
                corpus_size,
            ),
            partial(_extract_shingles, shingle_words=shingle_words),
            partial(_build_profiles, least=min_similarity),
            _PROFILE_SCHEMA,
        )
    )

    candidates = profiles.filter(F.col("group").isNotNull())
    shared_columns = [
        F.any_value(name).alias(name) for name in ("size", "group", "tokens")
    ]
    sets = stage(
        candidates.groupBy("fingerprint").agg(
            F.min("doc_id").alias("set_id"), *shared_columns
        )
    )
    doc_fingerprints = candidates.select("fingerprint", "doc_id").distinct()
    doc_to_set = skew_join(
        doc_fingerprints,
        sets.select("fingerprint", "set_id"),
        ["fingerprint"],
        spread_by=["doc_id"],
    )
    sets = _with_clusters(sets.drop("fingerprint"), min_similarity, crowd, tile_tokens)
    edges = (
        _open_groups(
            sets,
            stage(_build_probe_matrix(sets, min_similarity)),
            min_similarity,
            tile_tokens,
        )
        .union(sets.select("cluster", "set_id"))
        .union(doc_to_set.select("set_id", "doc_id"))
    )
    roots = connected_components(stage(edges.filter("a <> b"))).withColumnRenamed(
        "node", "doc_id"
    )
    return skew_join(
        profiles, roots, ["doc_id"], "left", spread_by=["fingerprint"]
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each `jaccard_components` component.

    Ties on ID are broken by ascending text. All rows with a null ID are kept. Rows are returned unchanged.
    """
    components = jaccard_components(
        docs, shingle_words=shingle_words, threshold=threshold
    ).dropna()
    duplicates = materialize(
        components.groupBy(
            "doc_id", (F.col("doc_id") == F.col("component_id")).alias("leads")
        )
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1 OR NOT leads")
    )
    keyed_docs = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("doc"))
    deduplicated = skew_join(
        keyed_docs,
        duplicates.select("doc_id"),
        ["doc_id"],
        "left_anti",
        spread_by=["doc.text"],
    )
    # Only rows that share a retained ID need to be sorted.
    if not (tied_ids := duplicates.filter("leads").select("doc_id")).isEmpty():
        tied_docs = skew_join(
            keyed_docs, tied_ids, ["doc_id"], "left_semi", spread_by=["doc.text"]
        )
        deduplicated = deduplicated.union(
            top_per_key(tied_docs, ["doc_id"], ["doc.text"], 1).drop("rank_no")
        )
    return deduplicated.select("doc.*")


def _extract_shingles(block: pa.Table, shingle_words: int) -> BlockEntries:
    """Return each row's distinct shingles, sorted by hash, with the row index as context."""
    words = tokenize_words(block["text"], NON_BLANKS)
    counts = np.diff(words.offsets)
    # Zero-pad each text so that short texts still produce one full shingle.
    padded_offsets = lengths_to_offsets(counts + shingle_words)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = words.hashes
    counts = np.maximum(counts - shingle_words + 1, np.minimum(counts, 1))
    hashes = mix(
        ngram_hashes(padded, shingle_words)[concat_ranges(padded_offsets[:-1], counts)]
    )
    order = argsort_hashes(hashes)
    hashes = hashes[order]
    row_ids = offsets_to_group_ids(lengths_to_offsets(counts))[order]
    distinct_idx = find_run_offsets(hashes, row_ids)[:-1]
    return BlockEntries(
        hashes[distinct_idx],
        np.ones(len(distinct_idx), np.uint8),
        row_ids[distinct_idx],
    )


def _build_profiles(
    block: pa.Table, shingles: BlockEntries, counts: KeyTotals, least: Fraction
) -> pa.Table:
    """Compute each row's set size and fingerprint, plus a group and shared tokens (rarest first) for candidates."""
    row_ids, n_rows = shingles.context, len(block)
    sizes = np.bincount(row_ids, minlength=n_rows)
    n_shared = np.bincount(row_ids[counts.repeated], minlength=n_rows)
    is_candidate = (
        _meets_threshold(n_shared, sizes, least)
        & (sizes > 0)
        & np.asarray(block["doc_id"].is_valid())
    )
    fingerprints = np.zeros((n_rows, 2), np.uint64)
    np.add.at(fingerprints[:, 0], row_ids, shingles.hashes)
    np.add.at(fingerprints[:, 1], row_ids, mix(shingles.hashes))

    shared_idx = np.flatnonzero(counts.repeated & is_candidate[row_ids])
    tokens = shingles.hashes[
        shared_idx[np.lexsort((counts.values[shared_idx], row_ids[shared_idx]))]
    ].view(np.int64)
    offsets = lengths_to_offsets(n_shared * is_candidate)
    # Group by the MinHash of the second frequency quartile, which excludes document-specific edits and boilerplate.
    quartile_sizes = n_shared[is_candidate] // 4
    quartile_hashes = mix(
        tokens[
            concat_ranges(
                offsets[:-1][is_candidate] + quartile_sizes, quartile_sizes + 1
            )
        ]
    ).view(np.int64)
    groups = np.zeros(n_rows, np.int64)
    groups[is_candidate] = np.minimum.reduceat(
        quartile_hashes, lengths_to_offsets(quartile_sizes + 1)[:-1]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "fingerprint": to_blobs(fingerprints.ravel(), 2 * np.arange(n_rows + 1)),
            "group": pa.array(groups, mask=~is_candidate),
            "tokens": to_lists(tokens, offsets),
        }
    )


def _meets_threshold(
    overlap: np.ndarray | Column, union: np.ndarray | Column, least: Fraction
) -> np.ndarray | Column:
    return overlap * least.denominator >= union * least.numerator


def _with_clusters(
    sets: DataFrame, least: Fraction, crowd: int, tile_tokens: int
) -> DataFrame:
    """Add `cluster`, the ID of a set each row is known to be connected to. Move large clusters to their own groups.

    In skewed groups, each set is compared with a few pivots: for each of its MinHash buckets, the set with the
    fewest unshared shingles.
    """
    is_skewed = (F.count("*") > crowd) | (
        F.sum("size") > _SKEWED_GROUP_TILES * tile_tokens
    )
    skewed_groups = materialize(
        sets.groupBy("group")
        .agg(is_skewed.alias("crowded"))
        .filter("crowded")
        .select("group")
    )
    if skewed_groups.isEmpty():
        return sets.withColumn("cluster", F.col("set_id"))

    members = materialize(
        skew_join(
            sets, skewed_groups, ["group"], "left_semi", spread_by=["set_id"]
        ).drop("group")
    )
    minhashes = F.transform(
        F.sequence(F.lit(1), F.lit(_PIVOT_SAMPLES)),
        lambda seed: F.array_min(
            F.transform("tokens", lambda token: F.xxhash64(token, seed))
        ),
    )
    buckets = materialize(
        members.select(
            "set_id",
            (F.col("size") - F.size("tokens")).alias("own"),
            F.explode(minhashes).alias("draw"),
        )
    )
    pivots = buckets.groupBy("draw").agg(
        F.min(F.struct("own", "set_id"))["set_id"].alias("a")
    )
    pairs = (
        join_summary(buckets, pivots, ["draw"], spread_by=["set_id"])
        .select("a", "set_id")
        .filter("a <> set_id")
    )
    pairs = materialize(pairs.distinct()).join(members, "set_id")
    pivot_sets = members.selectExpr(
        "set_id AS a", "size AS a_size", "tokens AS a_tokens"
    )
    pairs = skew_join(pairs, pivot_sets, ["a"], spread_by=["set_id"])
    overlap = F.size(F.array_intersect("tokens", "a_tokens")).cast("bigint")
    edges = pairs.filter(
        _meets_threshold(overlap, F.col("size") + F.col("a_size"), least / (1 + least))
    )

    clusters = connected_components(stage(edges.selectExpr("a", "set_id AS b"))).toDF(
        "set_id", "cluster"
    )
    cluster_sizes = materialize(
        join_summary(
            clusters,
            clusters.groupBy("cluster").count(),
            ["cluster"],
            spread_by=["set_id"],
        )
    )
    is_large = (F.col("count") > _LARGE_CLUSTER_SHARE * crowd) | (
        F.col("count") * F.col("size") > tile_tokens
    )
    group = F.when(is_large, F.xxhash64("cluster")).otherwise(F.col("group"))
    joined = sets.join(cluster_sizes, "set_id", "left")
    return joined.withColumns(
        {"group": group, "cluster": F.coalesce("cluster", "set_id")}
    ).drop("count")


def _build_probe_matrix(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return each set's candidate groups: those that may contain an equal or larger match from another cluster."""
    size = F.col("size")
    n_shared = F.size("tokens").cast("bigint")
    prefix = F.slice(
        "tokens",
        1,
        (n_shared - F.ceil(size * least.numerator / least.denominator) + 1).cast("int"),
    )
    # Positional filter: the tokens remaining after the first common token bound the overlap, and thus the match size.
    max_match_size = (
        F.floor(
            (n_shared - F.col("place"))
            * (least.numerator + least.denominator)
            / least.numerator
        )
        - size
    )
    entries = (
        sets.select("*", F.posexplode(prefix).alias("place", "token"))
        .withColumn("reach", max_match_size)
        .drop("tokens")
    )
    matrix = entries.groupBy("token", "group").agg(
        F.min("size").alias("least_size"),
        F.max(F.least("size", "reach")).alias("largest_query"),
        F.when(F.min("cluster") == F.max("cluster"), F.min("cluster")).alias(
            "sole_cluster"
        ),
    )
    probes = entries.filter("reach >= size").select(
        "token", "set_id", "cluster", "size", "reach"
    )
    return (
        skew_join(probes, matrix, ["token"], spread_by=["set_id"])
        .filter(
            "least_size <= reach AND size <= largest_query AND NOT sole_cluster <=> cluster"
        )
        .select("set_id", "size", "group")
        .distinct()
    )


def _open_groups(
    sets: DataFrame, visits: DataFrame, least: Fraction, tile_tokens: int
) -> DataFrame:
    """Verify candidate groups and return edges (`a`, `b`). Large member and query sides are partitioned into tiles."""

    def hash_partition(count_col: str) -> Column:
        return F.pmod(F.xxhash64("set_id"), F.col(count_col))

    def explode_partitions(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    token_counts = sets.selectExpr("group", "size AS held", "0 AS asked").union(
        visits.selectExpr("group", "0", "size")
    )
    partition_counts = [
        F.expr(
            f"least(ceil(sum({side}) / {tile_tokens}), count_if({side} > 0)) AS {side}_parts"
        )
        for side in ("held", "asked")
    ]
    tiling = materialize(
        token_counts.groupBy("group").agg(*partition_counts).filter("asked_parts > 0")
    )
    tile_keys = ["group", "held_part", "asked_part"]
    set_cols = ["set_id", "size", "tokens"]
    members = skew_join(sets, tiling, ["group"], spread_by=["set_id"]).select(
        "group",
        hash_partition("held_parts"),
        explode_partitions("asked_parts"),
        *set_cols,
    )
    queries = (
        skew_join(visits.drop("size"), tiling, ["group"], spread_by=["set_id"])
        .join(sets.select(*set_cols), "set_id")
        .select(
            "group",
            explode_partitions("held_parts"),
            hash_partition("asked_parts"),
            *set_cols,
        )
    )
    members, queries = (
        side.toDF(*tile_keys, *set_cols).groupBy(*tile_keys)
        for side in (members, queries)
    )
    return members.cogroup(queries).applyInArrow(
        lambda left, right: _open(left, right, least), "a bigint, b bigint"
    )


def _open(members: pa.Table, queries: pa.Table, least: Fraction) -> pa.Table:
    """Return enough edges to connect each query to all of its matching members, directly or transitively."""
    member_ids, member_sizes, member_tokens, member_offsets = _unpack(members)
    query_ids, query_sizes, query_tokens, query_offsets = _unpack(queries)
    vocab, member_token_ids = np.unique(member_tokens, return_inverse=True)
    query_token_ids = np.searchsorted(vocab, query_tokens)
    in_vocab = np.searchsorted(vocab, query_tokens, "right") > query_token_ids
    candidates = np.flatnonzero(
        _meets_threshold(sum_by_group(in_vocab, query_offsets), query_sizes, least)
    )
    index = OverlapIndex(member_token_ids, member_offsets) if len(candidates) else None

    edges = []
    component_ids = np.arange(len(member_ids))
    for query_idx in candidates:
        token_slice = slice(*query_offsets[query_idx : query_idx + 2])
        overlaps = index.overlaps(query_token_ids[token_slice][in_vocab[token_slice]])
        is_match = _meets_threshold(
            overlaps, query_sizes[query_idx] + member_sizes - overlaps, least
        )
        if not is_match.any():
            continue
        matched_roots = np.zeros(len(member_ids), bool)
        matched_roots[component_ids[is_match]] = True
        edges += [
            (member_id, query_ids[query_idx]) for member_id in member_ids[matched_roots]
        ]
        component_ids[matched_roots[component_ids]] = matched_roots.argmax()
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _unpack(sets: pa.Table) -> tuple[np.ndarray, ...]:
    tokens = sets["tokens"].combine_chunks()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    return (
        sets["set_id"].to_numpy(),
        sets["size"].to_numpy(),
        tokens.flatten().to_numpy(),
        offsets,
    )
