"""Temporal (as-of) joins within a resource.

A range join would pair all of a resource's rows with all of its timestamps. These operators instead union both sides
into one timeline and fill values forward or backward, so their cost is that of a sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.operators.skew import HotGroups, running_count, running_max, running_min
from quadflow.sources.scratch import materialize

_KEY_COLUMNS = ["resource_key"]


def with_next_timestamp(
    df: DataFrame,
    ts_column: str,
    events: DataFrame,
    event_ts_column: str,
    hot_groups: HotGroups,
    inclusive: bool,
) -> DataFrame:
    """Add the resource's first event time after each row's `ts_column` (or at it, if `inclusive`), or null if none."""
    event_times = (
        events.select(*_KEY_COLUMNS, F.col(event_ts_column).alias(ts_column))
        .distinct()
        .withColumn("is_mark", F.lit(True))
    )
    timeline = df.withColumn("is_mark", F.lit(False)).unionByName(
        event_times, allowMissingColumns=True
    )
    other_columns = [
        name for name in df.columns if name not in (*_KEY_COLUMNS, ts_column)
    ]
    filled = hot_groups.running(
        timeline.withColumn("tie", F.col("is_mark") == inclusive),
        _KEY_COLUMNS,
        [ts_column, "tie", *other_columns],
        descending=True,
        **{event_ts_column: running_min(F.when(F.col("is_mark"), F.col(ts_column)))},
    )
    return filled.filter(~F.col("is_mark")).select(*df.columns, event_ts_column)


def join_as_of(
    df: DataFrame, ts_column: str, hot_groups: HotGroups, **series: DataFrame
) -> DataFrame:
    """Add the `value` that each series had for the row's resource as of its `ts_column`.

    A series has one row of `resource_key`, `since` and `value` per change. A change applies from `since`, inclusive.
    """
    timeline = df.withColumn("is_row", F.lit(True))
    for name, changes in series.items():
        change_events = changes.select(
            *_KEY_COLUMNS,
            F.col("since").alias(ts_column),
            F.lit(False).alias("is_row"),
            F.struct("since", "value").alias(name),
        )
        timeline = timeline.unionByName(change_events, allowMissingColumns=True)
    other_columns = [
        name for name in df.columns if name not in (*_KEY_COLUMNS, ts_column)
    ]
    latest_values = {f"latest_{name}": running_max(F.col(name)) for name in series}
    filled = hot_groups.running(
        timeline, _KEY_COLUMNS, [ts_column, "is_row", *other_columns], **latest_values
    )
    return filled.filter("is_row").select(
        *df.columns, *[F.col(f"latest_{name}.value").alias(name) for name in series]
    )


def build_max_value_series(intervals: DataFrame, hot_groups: HotGroups) -> DataFrame:
    """Convert overlapping intervals to a series for `join_as_of`: the maximum value in effect, or null if none.

    `intervals` has `resource_key`, `value`, `valid_from` and `valid_to`, which is null for open-ended intervals.

    A resource's interval endpoints are numbered in time order. Open-ended intervals only need a running maximum. A
    bounded interval covers a range of positions, which is split into aligned power-of-two blocks as in a segment tree;
    each position then looks up its enclosing block at each level. This is O(n log n) regardless of overlap.
    """
    endpoints = intervals.withColumn(
        "since", F.explode(F.array_compact(F.array("valid_from", "valid_to")))
    )
    numbered = materialize(
        hot_groups.running(
            endpoints,
            _KEY_COLUMNS,
            ["since", "value"],
            position=running_count(),
            greatest_open=running_max(
                F.when(F.col("valid_to").isNull(), F.col("value"))
            ),
        )
    )
    bounded_intervals = (
        numbered.filter(F.col("valid_to").isNotNull())
        .groupBy(*_KEY_COLUMNS, "value", "valid_from")
        .agg(F.min("position").alias("start"), F.max("position").alias("stop"))
    )
    blocks = (
        bounded_intervals.withColumn(
            "level", F.explode(_block_levels(F.col("stop") - F.col("start")))
        )
        .withColumn("block", F.explode(_covering_blocks()))
        .groupBy(*_KEY_COLUMNS, "level", "block")
        .agg(F.max("value").alias("greatest_closed"))
    )
    lookups = (
        numbered.groupBy(*_KEY_COLUMNS, "since")
        .agg(
            F.max("position").alias("position"),
            F.max("greatest_open").alias("greatest_open"),
        )
        .withColumn("level", F.explode(_block_levels(F.col("position"))))
        .withColumn("block", F.expr("shiftright(position, level)"))
    )
    # One large block can contain half of a resource's positions, so only hot resources can have hot blocks.
    block_keys = (*_KEY_COLUMNS, "level", "block")
    hot_blocks = (
        HotGroups.find(lookups, *block_keys) if hot_groups else HotGroups(block_keys)
    )
    return (
        hot_blocks.join(lookups, blocks, "left")
        .groupBy(*_KEY_COLUMNS, "since")
        .agg(F.max(F.greatest("greatest_open", "greatest_closed")).alias("value"))
    )


def _block_levels(size: Column) -> Column:
    """Return the exponents of all powers of two up to `size`, which must be positive."""
    return F.sequence(F.lit(0), F.length(F.bin(size)) - 1)


def _covering_blocks() -> Column:
    """Return the blocks of length 2^`level` that fit within [`start`, `stop`) but whose parent block does not."""
    first_block = F.expr("shiftright(start - 1, level) + 1")
    last_block = F.expr("shiftright(stop, level) - 1")
    boundary_blocks = F.array(
        F.when(first_block % 2 == 1, first_block),
        F.when(last_block % 2 == 0, last_block),
    )
    return F.when(first_block <= last_block, F.array_compact(boundary_blocks))
