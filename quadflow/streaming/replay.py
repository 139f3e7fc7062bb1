"""Replay an archived topic through streaming jobs to backfill their tables."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadflow.functions import times
from quadflow.jobs.stages import BEHIND_CLOCK, REPLAY
from quadflow.sources.scratch import materialize_measured
from quadflow.sources.splits import small_splits
from quadflow.sources.topics import FolderTopic, create_heartbeat
from quadflow.store import Store
from quadflow.streaming.runner import catch_up, running

LOGGER = logging.getLogger(__name__)

SLICE_ROWS_SETTING = "spark.quadflow.replaySliceRows"
_SLICE_ROWS_PER_CORE = 1_000_000
_MIN_SLICES = 2
_SLICE_LABEL = "before-"
# The watermark has millisecond precision and lags the stream clock by one millisecond.
_CLOSING_MICROS = 3_000


def replay(
    records: DataFrame,
    store: Store,
    topic: FolderTopic,
    *queries: StreamingQuery,
    due: Column | None = None,
) -> None:
    """Publish archived records in arrival order to the source topic of a query chain, then stop the queries.

    The records are split into slices of about `spark.quadflow.replaySliceRows` rows. Each slice is a micro-batch, so
    state is evicted incrementally. `due` is the time until which the queries buffer a record. If it is given, a final
    heartbeat advances the stream clock just past the latest due time.

    A rerun publishes only the records missing from the topic. Late records, whose arrival time precedes the topic's
    clock, would fall into closed windows, so they are quarantined.
    """
    final_micros = (
        _arrival_micros()
        if due is None
        else F.greatest(_arrival_micros(), times.epoch_micros(due)) + _CLOSING_MICROS
    )
    with small_splits(store.spark), running(*queries):
        catch_up(queries[:1])
        (target_clock,) = records.agg(F.max(final_micros)).first()
        current_clock = max(
            (
                int(label.removeprefix(_SLICE_LABEL))
                for label in topic.labels(_SLICE_LABEL)
            ),
            default=None,
        )
        if current_clock is not None:
            records = _filter_on_time_records(
                topic.unseen(records), store, current_clock
            )
        if target_clock is not None and (
            current_clock is None or current_clock <= target_clock
        ):
            slice_end = _slice_end(records, target_clock)
            if due is not None:
                heartbeat_df = create_heartbeat(
                    store.spark, times.from_epoch_micros(F.lit(target_clock))
                )
                records = records.unionByName(heartbeat_df, allowMissingColumns=True)
            for _ in topic.add_each(
                records, slice_end, lambda end: f"{_SLICE_LABEL}{end}"
            ):
                catch_up(queries[:1])
        catch_up(queries)


def _filter_on_time_records(
    records: DataFrame, store: Store, clock_micros: int
) -> DataFrame:
    is_late = _arrival_micros() < clock_micros
    records, metrics = materialize_measured(records, behind=F.count_if(is_late))
    if metrics.behind:
        LOGGER.warning(
            "%d records arrived before the end of an earlier replay and are quarantined",
            metrics.behind,
        )
        rejection_columns = {"stage": F.lit(REPLAY), "reason": F.lit(BEHIND_CLOCK)}
        store.quarantine.add(records.filter(is_late).withColumns(rejection_columns))
    return records.filter(~is_late)


def _slice_end(records: DataFrame, clock_micros: int) -> Column:
    """Return the exclusive end of each record's slice. Slices split at quantiles; the last includes `clock_micros`."""
    spark = records.sparkSession
    default_rows = spark.sparkContext.defaultParallelism * _SLICE_ROWS_PER_CORE
    num_slices = max(
        _MIN_SLICES,
        records.count() // int(spark.conf.get(SLICE_ROWS_SETTING, str(default_rows)))
        + 1,
    )
    quantiles = [i / num_slices for i in range(1, num_slices)]
    (boundaries,) = records.agg(
        F.percentile_approx(_arrival_micros(), quantiles, 100 * num_slices)
    ).first()
    slice_ends = F.lit(
        sorted(
            {
                min(boundary, clock_micros) + 1
                for boundary in [*(boundaries or []), clock_micros]
            }
        )
    )
    return F.array_min(F.filter(slice_ends, lambda end: end > _arrival_micros()))


def _arrival_micros() -> Column:
    return times.epoch_micros(F.col("arrived_at"))
