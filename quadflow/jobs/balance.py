"""Reconciliation of change records across the three pipeline stages."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.functions import keys, times
from quadflow.jobs import stages
from quadflow.settings import Settings
from quadflow.sources.scratch import materialize
from quadflow.sources.splits import small_splits
from quadflow.sources.topics import FolderTopic
from quadflow.store import Store

_STAGES_BY_OUTCOME = {
    "rejected": [stages.APPLY, stages.REPLAY],
    "dropped": [stages.DEBOUNCE],
    "withheld": [stages.PUBLISH],
}
_COUNT_COLUMNS = ("received", "rejected", "dropped", "merged", "withheld", "announced")


def reconcile_stage_counts(
    records: DataFrame, settings: Settings, store: Store
) -> DataFrame:
    """Count change record outcomes per partition, based on the store's topics and quarantine.

    Each record is `rejected` at ingestion, `dropped` as late or `merged` into another by the debounce stage,
    `withheld` by the publish stage, or `announced`. Outcomes are matched per record, and merges per resource and
    window, so discrepancies cannot cancel out. A record with no outcome counts as `lost`, though it may still be in
    flight in a running service. Each extra outcome counts as `doubled`. Keys without a partition are grouped under
    the empty string.
    """
    if not all(isinstance(topic, FolderTopic) for topic in store.topics):
        raise ValueError(
            "a balance needs folder topics: a broker gives a record a new position at every stage"
        )

    def select_counts(df: DataFrame, **counts: Column) -> DataFrame:
        return df.select(
            "seq",
            "resource_key",
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def sum_columns(*names: str) -> list[Column]:
        return [F.zeroifnull(F.sum(name)).alias(name) for name in names]

    seconds = settings.aggregate_seconds
    window_key = (
        times.epoch_micros(times.window_start(F.col("ts"), seconds))
        if settings.debounces
        else F.col("seq")
    )
    sources = [
        select_counts(records, received=F.lit(1), window=window_key),
        select_counts(
            store.quarantine.read(),
            **{
                outcome: F.col("stage").isin(names)
                for outcome, names in _STAGES_BY_OUTCOME.items()
            }
        ),
        select_counts(store.topics.cache.read(), merged=F.col("record_count") - 1),
        select_counts(store.topics.events.read(), announced=F.lit(1)),
    ]
    by_record = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sources
    ).groupBy("seq", "resource_key")
    outcome_diff = F.col("received") - sum(
        map(F.col, [*_STAGES_BY_OUTCOME, "announced"])
    )
    by_window = (
        by_record.agg(F.max("window").alias("window"), *sum_columns(*_COUNT_COLUMNS))
        .withColumns(
            {
                "silent": _clamp_non_negative(outcome_diff),
                "repeated": _clamp_non_negative(-outcome_diff),
            }
        )
        .groupBy("resource_key", "window")
        .agg(*sum_columns(*_COUNT_COLUMNS, "silent", "repeated"))
    )
    discrepancy = F.col("silent") - F.col("merged")
    by_partition = (
        by_window.withColumns(
            {
                "lost": _clamp_non_negative(discrepancy),
                "doubled": F.col("repeated") + _clamp_non_negative(-discrepancy),
            }
        )
        .groupBy(
            F.coalesce(keys.partition_of(F.col("resource_key")), F.lit("")).alias(
                "partition_name"
            )
        )
        .agg(*sum_columns(*_COUNT_COLUMNS, "lost", "doubled"))
    )
    with small_splits(store.spark):
        return materialize(by_partition)


def _clamp_non_negative(value: Column) -> Column:
    return F.greatest(value, F.lit(0))
