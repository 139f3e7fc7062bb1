"""Topics, the durable queues between pipeline stages, and their file-based implementation."""

from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import takewhile
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadflow import schemas
from quadflow.operators.lookup import Lookup
from quadflow.sources.commits import Commit
from quadflow.sources.tables import Table
from quadflow.vocabulary import AGGREGATE_TOPIC, CACHE_TOPIC, EVENT_TOPIC

COMMITS_PER_BATCH_SETTING = "spark.quadflow.commitsPerBatch"
DEFAULT_COMMITS_PER_BATCH = 64


def is_heartbeat() -> Column:
    """Match heartbeats: records with a null `seq`, whose `arrived_at` lets windows close on an idle topic."""
    return F.col("seq").isNull()


def create_heartbeat(spark: SparkSession, now: Column) -> DataFrame:
    """Create a `FolderTopic` heartbeat, which signals that no subsequent record has an arrival time before `now`."""
    return spark.range(1, numPartitions=1).select(now.alias("arrived_at"))


def record_position(records: DataFrame) -> Column:
    """Return a struct that identifies a record: `seq`, plus `origin` for records from a broker."""
    return F.struct("seq", *{"origin"} & set(records.columns))


class Feed(NamedTuple):
    """A `stream` with bounded micro-batches, and a `records` function that loads each micro-batch's records."""

    stream: DataFrame
    records: Callable[[DataFrame], DataFrame]


class Topic(Protocol):
    """Interface that pipeline stages use to publish and consume records."""

    def add(self, rows: DataFrame, batch_label: str | None = None) -> None:
        """Publish records."""

    def read(self) -> DataFrame:
        """Return all records published so far."""

    def stream(self) -> DataFrame:
        """Return the records as a stream, for use with Spark's stateful operators."""

    def feed(self) -> Feed:
        """Return a `Feed` for jobs that process records one micro-batch at a time."""


class Topics(NamedTuple):
    """The application's topics, in pipeline order."""

    changes: Topic
    aggregate: Topic
    cache: Topic
    events: Topic


class FolderTopic(Table):
    """A topic backed by a table. Commits are atomic, so a micro-batch always contains complete commits."""

    # Must not be a hidden file to Spark, since `feed` streams the manifests.
    manifest = "commit.json"

    def read(self, lookup: Lookup | None = None) -> DataFrame:
        """Return all published records that have not expired, excluding heartbeats."""
        return super().read(lookup).filter(~is_heartbeat())

    def stream(self) -> DataFrame:
        """Stream the records in commit order. Each micro-batch consumes the entire backlog."""
        return self.spark.readStream.schema(self.schema).parquet(
            f"{self.path}/commit=*", pathGlobFilter="*.parquet"
        )

    def feed(self) -> Feed:
        """Stream up to `spark.quadflow.commitsPerBatch` commits per batch. Limiting data files would split commits."""
        max_commits = self.spark.conf.get(
            COMMITS_PER_BATCH_SETTING, str(DEFAULT_COMMITS_PER_BATCH)
        )
        reader = self.spark.readStream.schema("number bigint").option(
            "maxFilesPerTrigger", max_commits
        )

        def load_records(manifests: DataFrame) -> DataFrame:
            return self._scan(
                [self._folder(row.number) for row in manifests.collect()]
            ).selectExpr(*self.columns)

        return Feed(reader.json(f"{self.path}/commit=*/{self.manifest}"), load_records)

    def batches(self, after: int = 0) -> Iterator[tuple[int, DataFrame]]:
        """Yield the number and records of each commit numbered higher than `after`, oldest first."""
        for commit in reversed(
            list(takewhile(lambda commit: commit.number > after, self._chain()))
        ):
            yield commit.number, self.scan(commits=[commit]).selectExpr(*self.columns)

    def fold(self) -> None:
        """Skip compaction, because consumers would read the compacted files as new records."""

    def _chain(self) -> Iterator[Commit]:
        # The oldest commits may have been deleted by time-based retention.
        with suppress(FileNotFoundError):
            yield from super()._chain()


def build_folder_topics(spark: SparkSession, folder: str) -> Topics:
    """Build the file-based topics under `folder`. The four change topics share one table, distinguished by `topic`."""
    # Heartbeats differ only in their arrival time, so it is part of the deduplication key.
    dedup_keys = ["seq", "resource_key", "arrived_at"]
    return Topics(
        changes=FolderTopic(
            spark, f"{folder}/changes", schemas.CHANGE_RECORD_SCHEMA, dedup_keys
        ),
        aggregate=FolderTopic(
            spark,
            f"{folder}/{AGGREGATE_TOPIC}",
            schemas.FORWARDED_RECORD_SCHEMA,
            dedup_keys,
        ),
        cache=FolderTopic(
            spark, f"{folder}/{CACHE_TOPIC}", schemas.REFRESH_REQUEST_SCHEMA, dedup_keys
        ),
        events=FolderTopic(
            spark,
            f"{folder}/{EVENT_TOPIC}",
            schemas.EVENT_SCHEMA,
            ["seq", "resource_key"],
        ),
    )
