"""Tests for subscriber sinks that consume a job's topics independently."""

from __future__ import annotations

import pytest

from forecourt import cli, schemas
from forecourt.feed.topics import TOPICS, with_sink_partition, resolve_topic_patterns
from forecourt.sources.commits import CommitFolder
from forecourt.streaming.sinks import FolderSink
from forecourt.streaming.subscribers import DELIVERIES, catch_up
from tests.builders import NOON, table
from tests.comparison import rows_of


def publish(folder: CommitFolder, *seq_topic_pairs: tuple[int, str]) -> str:
    messages = table(
        folder.spark,
        [(seq, topic, NOON, "{}") for seq, topic in seq_topic_pairs],
        schemas.MESSAGES,
    )
    return folder.commit({TOPICS: with_sink_partition(messages)}).name


def test_failing_subscriber_stores_each_message_once_without_blocking_others(
    spark, tmp_path
):
    folder = CommitFolder(spark, str(tmp_path / "clean"))
    first_id = publish(
        folder,
        (1, "clean/station"),
        (2, "clean/price"),
        (2, "clean/combined"),
        (4, "clean/price"),
    )
    empty_id = publish(folder)
    sink = FolderSink(str(tmp_path / "sink"))
    attempted_ids = []

    def flaky_sink(delivery_id, messages):
        """Write each delivery, then raise on its first attempt to simulate a lost acknowledgement."""
        attempted_ids.append(delivery_id)
        sink(delivery_id, messages)
        if attempted_ids.count(delivery_id) == 1:
            raise OSError("made-up failure")

    def run_subscriber():
        return catch_up(
            spark,
            folder.path,
            flaky_sink,
            str(tmp_path / "progress"),
            ["*/price", "clean/station"],
        )

    with pytest.raises(OSError, match="made-up failure"):
        run_subscriber()
    last_id = publish(folder, (7, "clean/price"), (7, "clean/combined"))
    path_options = [
        "--sink-dir",
        str(tmp_path / "other"),
        "--progress-dir",
        str(tmp_path / "own"),
    ]
    cli.main(
        [
            "catch-up",
            "--input-dir",
            folder.path,
            *path_options,
            "--topics",
            "clean/combined",
        ]
    )
    assert rows_of(FolderSink(str(tmp_path / "other")).messages(spark), "seq") == [
        (2,),
        (7,),
    ]

    for _ in range(2):
        with pytest.raises(OSError, match="made-up failure"):
            run_subscriber()
    assert run_subscriber().name == run_subscriber().name and attempted_ids == [
        first_id,
        first_id,
        empty_id,
        empty_id,
        last_id,
        last_id,
    ]
    assert rows_of(sink.messages(spark), "seq") == [(1,), (2,), (4,), (7,)]
    assert rows_of(
        CommitFolder(spark, str(tmp_path / "progress")).appended(DELIVERIES)
    ) == [
        (first_id, "clean/price", 2, 2, 4),
        (first_id, "clean/station", 1, 1, 1),
        (last_id, "clean/price", 1, 7, 7),
    ]


def test_rejects_missing_source_mismatched_checkpoint_and_invalid_topics(
    spark, tmp_path
):
    raw, clean = (
        CommitFolder(spark, str(tmp_path / name)) for name in ("raw", "clean")
    )
    subscriber_args = FolderSink(str(tmp_path / "sink")), str(tmp_path / "progress")
    with pytest.raises(FileNotFoundError):
        catch_up(spark, raw.path, *subscriber_args)
    publish(raw, (1, "raw/price"))
    publish(clean, (1, "clean/price"))
    catch_up(spark, raw.path, *subscriber_args)
    with pytest.raises(ValueError, match="another folder"):
        catch_up(spark, clean.path, *subscriber_args)
    for patterns in ([], ["raw/*", "clean/prices"]):
        with pytest.raises(ValueError, match="each match one"):
            resolve_topic_patterns(patterns)
