"""Start, await and stop streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quadflow.sources.scratch import scratch_scope
from quadflow.sources.tables import Table
from quadflow.sources.topics import Topic
from quadflow.store import Store
from quadflow.vocabulary import names, using

TRIGGER_SETTING = "spark.quadflow.triggerSeconds"

BatchWriter = Callable[[DataFrame, str], None]


class LostRecordsError(RuntimeError):
    """Raised when a watermark drops records because a topic delivered them out of arrival order."""


def start(
    stream: DataFrame,
    name: str,
    store: Store,
    batch_writer: BatchWriter,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `batch_writer` with a label that is stable across retries.

    For a stateful stream, `batch_writer` must evaluate every batch exactly once, even one it has already written.
    """
    vocabulary = names()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), using(vocabulary):
            batch_writer(batch_df, f"{name}-{batch_id}")

    stream_writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", store.checkpoint(name)
    )
    interval = f"{store.spark.conf.get(TRIGGER_SETTING, '0')} seconds"
    with _stream_defaults(store.spark):
        return (
            stream_writer.trigger(processingTime=interval)
            .foreachBatch(write_batch)
            .start()
        )


def consume(
    topic: Topic, name: str, store: Store, batch_writer: BatchWriter
) -> StreamingQuery:
    """Start a query that passes a topic's records to `batch_writer` unchanged, in micro-batches of bounded size."""
    feed = topic.feed()
    return start(
        feed.stream,
        name,
        store,
        lambda batch_df, batch_label: batch_writer(feed.records(batch_df), batch_label),
    )


def create_table_writer(table: Table) -> BatchWriter:
    """Return an idempotent writer that appends each micro-batch of a stateful stream to the table."""

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        if table.has(batch_label):
            # The query stopped between this write and its checkpoint. Evaluate the batch anyway to update the state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add(batch_df, batch_label)

    return write_batch


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[Sequence[StreamingQuery]]:
    """Check for dropped records on success and always stop the queries on exit. Restarts resume from checkpoints."""
    try:
        yield queries
        check_for_dropped_records(queries)
    finally:
        for query in queries:
            query.stop()


def catch_up(queries: Sequence[StreamingQuery]) -> None:
    """Block until the queries, ordered from upstream to downstream, have processed all available data."""
    for query in queries:
        query.processAllAvailable()


def check_for_dropped_records(queries: Sequence[StreamingQuery]) -> None:
    """Raise `LostRecordsError` if a recent micro-batch reports rows dropped by the watermark."""
    for progress in (
        progress for query in queries for progress in query.recentProgress
    ):
        if num_dropped := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            raise LostRecordsError(
                f"the watermark dropped {num_dropped} rows in batch {progress.batchId} of {progress.id}"
            )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset session configs. A query copies them at startup, so they are unset again on exit."""
    defaults = {
        # Keep state off-heap and upload only its changelog.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state row count would require a read before every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # Merge a hot key's records into sessions before the shuffle.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "false":
        # Set the number of state partitions, which cannot change once checkpointed.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
