"""Streaming debounce strategies for the aggregate topic: tumbling window, timer and session window."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadflow import schemas
from quadflow.functions import times
from quadflow.jobs import stages
from quadflow.operators import debounce
from quadflow.operators.skew import skew_join
from quadflow.settings import Settings
from quadflow.sources.scratch import materialize_measured, persisted
from quadflow.sources.tables import Table
from quadflow.sources.topics import FolderTopic, create_heartbeat, is_heartbeat
from quadflow.store import Store
from quadflow.streaming.clock import EVENT_TIME, on_arrival_clock
from quadflow.streaming.runner import consume, create_table_writer, start

LOGGER = logging.getLogger(__name__)

_RECORD_COLUMNS = ("seq", "ts", "arrived_at", "resource_key", "payload")
BURST_SCHEMA = (
    "resource_key string, first_arrival timestamp_ntz, last_arrival timestamp_ntz, refresh_at timestamp_ntz, "
    "record_count bigint, last_seq bigint"
)


def start_debounce(settings: Settings, store: Store) -> StreamingQuery:
    """Write one final record per resource and window to the cache topic when the window closes.

    Allowed lateness is zero. Late and null-key records are quarantined, and each batch logs its late record count.
    Records recovered from quarantine are forwarded immediately, as are all records when debouncing is disabled.
    """
    settings.require_valid()
    topic = store.topics.aggregate
    if not settings.debounces:
        return consume(
            topic,
            "pass",
            store,
            lambda df, label: stages.debounce_backlog(df, settings, store, label),
        )

    records = topic.stream()
    seconds = settings.aggregate_seconds
    is_recovered = (
        F.col("recovered").eqNullSafe(True)
        if "recovered" in records.columns
        else F.lit(False)
    )
    is_late = debounce.is_late(seconds) & ~is_recovered
    reason = F.when(F.col("resource_key").isNull(), debounce.NO_KEY).when(
        is_late, debounce.LATE
    )
    windowed = records.withColumns(
        {"window_start": times.window_start(F.col("ts"), seconds), "reason": reason}
    )
    is_buffered = F.col("reason").isNull() & ~is_recovered
    debounced = _emit_earliest_when_due(
        windowed, is_buffered, times.window_end(F.col("ts"), seconds)
    )
    count_col = F.lit(1).alias("record_count")
    bypassed = windowed.filter(~is_buffered & ~is_heartbeat()).select(
        *_RECORD_COLUMNS, "window_start", "reason", count_col
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with persisted(batch_df):
            counts_by_reason = dict(batch_df.groupBy("reason").count().collect())
            refresh_count = counts_by_reason.get(None, 0)
            late_count = counts_by_reason.get(debounce.LATE, 0)
            LOGGER.info(
                "%s: %d refreshes, %d late records dropped",
                batch_label,
                refresh_count,
                late_count,
            )
            if counts_by_reason.keys() - {None}:
                rejected = batch_df.filter(F.col("reason").isNotNull())
                store.quarantine.add(
                    rejected.withColumn("stage", F.lit(stages.DEBOUNCE)), batch_label
                )
            if refresh_count:
                store.topics.cache.add(
                    batch_df.filter(F.col("reason").isNull()), batch_label
                )

    return start(
        debounced.unionByName(bypassed, allowMissingColumns=True),
        stages.DEBOUNCE,
        store,
        write_batch,
    )


def count_late_records(store: Store) -> int:
    """Count the late records dropped by the debounce stage across all runs."""
    return store.quarantine.read().filter(F.col("reason") == debounce.LATE).count()


def start_pane_timer(
    store: Store, seconds: int, max_lateness: int = times.SECONDS_PER_HOUR
) -> list[StreamingQuery]:
    """Write one record per resource and window to the cache topic, `seconds` after the window's first record arrived.

    Records are dropped if they arrive after the timer fires, or at least `max_lateness` seconds after the window ends.
    Two queries use built-in aggregations so that hot keys are partially aggregated before the shuffle. The first tracks
    each window's first arrival and forwards the records that arrive before its deadline; the second fires the timer.
    """
    panes = FolderTopic(
        store.spark, f"{store.folder}/topics/panes", schemas.REFRESH_REQUEST_SCHEMA
    )
    keys = ["resource_key", "window_start"]
    records = store.topics.aggregate.stream().withColumn(
        "window_start", times.window_start(F.col("ts"), seconds)
    )
    expiry = F.col("window_start") + times.seconds_interval(seconds + max_lateness)
    is_valid = F.col("resource_key").isNotNull() & (F.col("arrived_at") < expiry)
    timers = (
        on_arrival_clock(records, is_valid, *keys, "arrived_at", due=expiry)
        .groupBy(*keys, EVENT_TIME)
        .agg((F.min("arrived_at") + times.seconds_interval(seconds)).alias("closed_at"))
        .drop(EVENT_TIME)
    )

    def write_panes(batch_df: DataFrame, batch_label: str) -> None:
        # In update mode, a micro-batch contains its input records and the timer row for each of their windows.
        batch_df, metrics = materialize_measured(
            batch_df, store.spark, now=F.max(times.epoch_micros(F.col("arrived_at")))
        )
        if metrics.now is None:
            return
        arrivals = batch_df.filter(is_valid).drop("closed_at")
        deadlines = batch_df.select(*keys, "closed_at").dropna()
        on_time_records = skew_join(arrivals, deadlines, *keys).filter(
            "arrived_at < closed_at"
        )
        heartbeat = create_heartbeat(
            store.spark, times.from_epoch_micros(F.lit(metrics.now))
        )
        panes.add(
            on_time_records.unionByName(heartbeat, allowMissingColumns=True),
            batch_label,
        )

    def write_refreshes(batch_df: DataFrame, batch_label: str) -> None:
        with persisted(batch_df):
            if batch_df.count():
                store.topics.cache.add(batch_df, batch_label)

    with_timers = records.unionByName(timers, allowMissingColumns=True)
    refreshes = _emit_earliest_when_due(
        panes.stream(), ~is_heartbeat(), F.col("closed_at")
    )
    return [
        start(with_timers, "admit", store, write_panes, "update"),
        start(refreshes, "fire", store, write_refreshes),
    ]


def get_bursts_table(store: Store) -> Table:
    """Return the output table of `start_quiet_period`."""
    return store.table("bursts", BURST_SCHEMA)


def start_quiet_period(store: Store, seconds: int) -> StreamingQuery:
    """Sessionize each resource's requests, writing one row per burst after more than `seconds` of inactivity."""
    keyed_records = on_arrival_clock(
        store.topics.aggregate.stream(),
        F.col("resource_key").isNotNull(),
        "resource_key",
        "arrived_at",
        "seq",
    )
    sessions = keyed_records.groupBy(
        "resource_key", F.session_window(EVENT_TIME, f"{seconds} seconds")
    ).agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max(F.struct("arrived_at", "seq")).alias("last"),
        F.count("*").alias("record_count"),
    )
    bursts = sessions.withColumns(
        {
            "last_arrival": F.col("last.arrived_at"),
            "refresh_at": F.col("last.arrived_at") + times.seconds_interval(seconds),
            "last_seq": F.col("last.seq"),
        }
    )
    return start(bursts, "quiet", store, create_table_writer(get_bursts_table(store)))


def _emit_earliest_when_due(
    records: DataFrame, condition: Column, deadline: Column
) -> DataFrame:
    """Emit the earliest record per resource and window once the watermark reaches `deadline`, output as `closed_at`."""
    pending_records = on_arrival_clock(
        records, condition, *_RECORD_COLUMNS, "window_start", due=deadline
    )
    earliest_records = debounce.get_earliest_records(
        pending_records, "window_start", EVENT_TIME
    )
    return earliest_records.withColumn(
        "closed_at", times.from_instant(F.col(EVENT_TIME))
    ).drop(EVENT_TIME)
