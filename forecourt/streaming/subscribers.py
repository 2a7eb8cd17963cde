"""Subscribers: sinks that consume a job's topics independently, starting from the earliest message.

A sink attached to a job blocks it on failure and misses earlier messages. A subscriber reads the job's commits
and tracks its own progress, so any number of subscribers can join, lag or fail independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.topics import TOPICS, filter_by_topic, resolve_topic_patterns
from forecourt.runtime import files
from forecourt.sources.commits import Commit, CommitFolder
from forecourt.sources.layout import Table
from forecourt.streaming.sinks import Sink

DELIVERIES = Table(
    "deliveries",
    "delivery_id string, topic string, messages bigint, first_seq bigint, last_seq bigint",
)


def catch_up(
    spark: SparkSession,
    input_dir: str,
    sink: Sink,
    progress_dir: str,
    topics: Sequence[str] = ("*",),
) -> Commit | None:
    """Deliver to a sink, in order, the messages a gatherer or cleaner published to `input_dir` since the last call.

    `topics` are names or patterns such as `clean/*`. Each delivery uses the id that the job's own sink would get,
    and is redelivered with the same messages on later calls until the sink succeeds. It is then recorded in the
    `deliveries` log in `progress_dir`. Returns the latest commit in that log, if any.
    """
    if not files.exists(spark, input_dir):
        raise FileNotFoundError(f"nothing has been published to {input_dir}")
    subscribed_topics = resolve_topic_patterns(topics)
    delivery_log = CommitFolder(spark, progress_dir)
    for commit in get_undelivered_commits(CommitFolder(spark, input_dir), delivery_log):
        messages_df = filter_by_topic(commit.read(TOPICS), *subscribed_topics)
        sink(commit.name, messages_df)
        delivery_log.commit(
            {DELIVERIES: _summarize_delivery(commit.name, messages_df)}, commit.name
        )
    return delivery_log.last_holding(DELIVERIES)


def get_undelivered_commits(
    source_folder: CommitFolder, delivery_log: CommitFolder
) -> list[Commit]:
    """Return the message commits not yet recorded in a subscriber's delivery log."""
    last_delivery = delivery_log.last_holding(DELIVERIES)
    if last_delivery is None:
        return source_folder.holding(TOPICS)
    commit_numbers = {commit.name: commit.number for commit in source_folder.commits}
    if last_delivery.label not in commit_numbers:
        raise ValueError(
            f"{delivery_log.path} holds the progress on another folder than {source_folder.path}"
        )
    return source_folder.holding(TOPICS, commit_numbers[last_delivery.label])


def _summarize_delivery(delivery_id: str, messages_df: DataFrame) -> DataFrame:
    agg_exprs = (
        F.count("*").alias("messages"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return (
        messages_df.groupBy("topic")
        .agg(*agg_exprs)
        .withColumn("delivery_id", F.lit(delivery_id))
    )
