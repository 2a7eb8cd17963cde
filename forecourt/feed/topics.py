"""Topic names and helpers. A message is a row (`seq`, `topic`, `received_at`, `payload`); `seq` is arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.runtime.files import escape_glob
from forecourt.sources.layout import Table

RAW_PRICE = "raw/price"
RAW_STATION = "raw/station"
CLEAN_PRICE = "clean/price"
CLEAN_STATION = "clean/station"
CLEAN_COMBINED = "clean/combined"
ALL_TOPICS = (RAW_PRICE, RAW_STATION, CLEAN_PRICE, CLEAN_STATION, CLEAN_COMBINED)

TOPICS = Table("topics", schemas.MESSAGES, partition_by=["sink"])


def filter_by_topic(messages: DataFrame, *topics: str) -> DataFrame:
    """Return the messages whose topic exactly matches one of `topics`."""
    return messages.filter(F.col("topic").isin(*topics))


def resolve_topic_patterns(patterns: Sequence[str]) -> list[str]:
    """Resolve names or glob patterns, such as `*/price`, to topics. Each must match at least one topic."""
    matches = {
        pattern: {topic for topic in ALL_TOPICS if fnmatchcase(topic, pattern)}
        for pattern in patterns
    }
    if not matches or not all(matches.values()):
        raise ValueError(
            f"give patterns that each match one of {', '.join(ALL_TOPICS)}, not {list(patterns)}"
        )
    return sorted(set().union(*matches.values()))


def republish(
    df: DataFrame, topic: str, payload: Column | str = "payload"
) -> DataFrame:
    """Build messages for another topic, preserving the `seq` and `received_at` of the source rows."""
    return df.select("seq", F.lit(topic), "received_at", payload).toDF(
        "seq", "topic", "received_at", "payload"
    )


def with_sink_partition(messages: DataFrame) -> DataFrame:
    """Add the `sink` partition column of `TOPICS`, so each topic is written to its own directory."""
    return messages.withColumn("sink", F.translate("topic", "/", "_"))


def topic_path(output_dir: str, topic: str | None = None) -> str:
    """Return the glob path that downstream jobs read to consume one topic, or all topics, from `output_dir`."""
    partition_suffix = f"/sink={topic.replace('/', '_')}" if topic else ""
    return f"{escape_glob(output_dir)}/commit=*/{TOPICS.name}{partition_suffix}"
