"""Sinks: destinations for a job's messages in addition to its own output directory.

A job commits a batch, then delivers the committed messages to the sink under the commit's id. If delivery fails,
or the job stops before Spark checkpoints the batch, the restarted job redelivers the same messages with the same id
before any newer ones. A sink that deduplicates by delivery id therefore stores each message exactly once.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.runtime import files
from forecourt.runtime.evaluation import create_empty_df
from forecourt.sources.layout import Table


class Sink(Protocol):
    """Accepts one delivery and raises unless it is durably stored. Within a topic, `seq` defines message order."""

    def __call__(self, delivery_id: str, messages: DataFrame, /) -> None: ...


@dataclass(frozen=True)
class FolderSink:
    """An idempotent sink that writes each delivery atomically to its own subdirectory. Multiple jobs may share it."""

    path: str

    def __call__(self, delivery_id: str, messages: DataFrame) -> None:
        spark = messages.sparkSession
        if not files.exists(spark, f"{self.path}/{delivery_id}"):
            with suppress(FileExistsError), files.new_folder(
                spark, self.path, delivery_id
            ) as staging_dir:
                Table("messages").write(messages, staging_dir)

    def messages(
        self, spark: SparkSession, schema: str = schemas.MESSAGES
    ) -> DataFrame:
        """Read all messages delivered so far. Columns missing from a delivery are read as null."""
        if not files.exists(spark, self.path):
            return create_empty_df(spark, schema)
        return spark.read.load(
            files.escape_glob(self.path), "parquet", schema, recursiveFileLookup=True
        )
