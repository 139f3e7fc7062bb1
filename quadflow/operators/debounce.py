"""Debounce records to one refresh per resource and tumbling window, and report on savings and late records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.functions import keys, times
from quadflow.operators.grouping import aggregate_by
from quadflow.operators.skew import HotGroups
from quadflow.operators.temporal import with_next_timestamp

NO_KEY = "no_key"
LATE = "late"
# Window size for reports and monitors that do not read it from the settings.
DEFAULT_WINDOW_SECONDS = 4


def is_late(window_seconds: int) -> Column:
    """Return whether the record arrived at or after the end of its window."""
    return F.col("arrived_at") >= times.window_end(F.col("ts"), window_seconds)


def get_earliest_records(records: DataFrame, *group_columns: str) -> DataFrame:
    """Return the earliest record for each resource and group, with the group's `record_count`.

    Any record would work, since a refresh rebuilds the resource from its log; the earliest keeps reruns deterministic.
    """
    earliest_record = F.min(F.struct("ts", "seq", "arrived_at", "payload")).alias(
        "survivor"
    )
    deduplicated = aggregate_by(
        records,
        ["resource_key", *group_columns],
        F.count("*").alias("record_count"),
        earliest_record,
    )
    return deduplicated.select(
        "resource_key", *group_columns, "record_count", "survivor.*"
    )


def debounce(records: DataFrame, window_seconds: int) -> DataFrame:
    """Keep one record per key and `ts` window. A window size of zero or less passes all records through."""
    if window_seconds <= 0:
        return records.withColumns(
            {
                "window_start": F.lit(None).cast("timestamp_ntz"),
                "record_count": F.lit(1).cast("long"),
            }
        )
    keyed_records = records.filter(F.col("resource_key").isNotNull())
    return get_earliest_records(
        keyed_records.withColumn(
            "window_start", times.window_start(F.col("ts"), window_seconds)
        ),
        "window_start",
    )


def compute_debounce_savings(records: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Compute the refresh count after debouncing and the mean added latency, per interval and partition.

    Intervals are whole seconds, so records are pre-aggregated per key and second before being exploded by interval.
    """
    micros = times.epoch_micros(F.col("ts"))
    timestamps = records.select(
        "resource_key",
        micros.alias("micros"),
        F.pmod(micros, F.lit(times.MICROS_PER_SECOND)).alias("into"),
    )
    per_second = timestamps.groupBy(
        "resource_key", (F.col("micros") - F.col("into")).alias("second")
    ).agg(F.count("*").alias("records"), F.sum("into").alias("into"))

    interval = F.col("interval_seconds")
    record_count = F.col("records")
    second = F.col("second")
    is_enabled = interval > 0
    remaining_micros = F.when(
        is_enabled,
        interval * times.MICROS_PER_SECOND
        - F.pmod(second, interval * times.MICROS_PER_SECOND),
    )
    per_window = (
        per_second.withColumn(
            "interval_seconds", F.explode(F.lit(list(intervals)).cast("array<bigint>"))
        )
        .groupBy(
            "interval_seconds",
            "resource_key",
            (second + remaining_micros).alias("window_end"),
        )
        .agg(
            F.sum(record_count).alias("records"),
            F.sum(remaining_micros * record_count - F.col("into")).alias("wait_micros"),
        )
    )

    total_records = F.sum(record_count)
    refresh_count = F.sum(F.when(is_enabled, 1).otherwise(record_count))
    total_wait_micros = F.coalesce(
        F.sum(F.col("wait_micros").cast("double")), F.lit(0.0)
    )
    return per_window.groupBy(
        "interval_seconds",
        keys.partition_of(F.col("resource_key")).alias("partition_name"),
    ).agg(
        total_records.alias("record_count"),
        refresh_count.alias("refresh_count"),
        (1 - refresh_count / total_records).alias("saved_share"),
        F.max(F.when(is_enabled, record_count).otherwise(1)).alias("largest_group"),
        (total_wait_micros / total_records / times.MICROS_PER_SECOND).alias(
            "mean_wait_seconds"
        ),
    )


def find_late_records(records: DataFrame, window_seconds: int) -> DataFrame:
    """Find late-arriving records, each with the time of its resource's next refresh as `covered_at`."""
    if window_seconds <= 0:
        raise ValueError("no record is late when debouncing is off")
    keyed_records = records.filter(F.col("resource_key").isNotNull())
    window_end = times.window_end(F.col("ts"), window_seconds)
    late_records = keyed_records.filter(is_late(window_seconds)).select(
        "seq", "resource_key", "ts", "arrived_at"
    )
    refreshes = keyed_records.filter(~is_late(window_seconds)).select(
        "resource_key", window_end.alias("covered_at")
    )

    hot_groups = HotGroups.find(keyed_records, "resource_key")
    return with_next_timestamp(
        late_records, "arrived_at", refreshes, "covered_at", hot_groups, inclusive=False
    ).select(
        "seq",
        "resource_key",
        times.window_start(F.col("ts"), window_seconds).alias("window_start"),
        times.micros_between(window_end, F.col("arrived_at")).alias("late_micros"),
        "covered_at",
    )
