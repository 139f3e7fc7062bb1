"""Skew-aware joins and running aggregates that never process a very large group in a single task.

One container can account for a third of a log. Aggregations tolerate this because Spark partially aggregates before
the shuffle. Window functions do not, and adaptive query execution (AQE) splits a skewed join only if no adjacent
operator shares its partitioning. `HotGroups` detects the large groups in one cheap pass and splits only those, so the
remaining rows use the regular plan. Which groups are detected affects performance, never the result.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quadflow.sources.scratch import materialize

HOT_ROWS_SETTING = "spark.quadflow.hotGroupRows"
DEFAULT_HOT_ROWS = 25_000
# A hot group has at least this fraction of a table's rows, which caps a table at about ten thousand hot groups.
HOT_ROW_FRACTION = 1e-4
_SAMPLED_ROWS_PER_HOT_GROUP = 200

PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class RunningAggregate(NamedTuple):
    """An aggregate over a window frame, with a function that merges two partial results."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    value: Column
    frame: tuple[int, int]


def running_sum(
    value: Column, frame: tuple[int, int] = CUMULATIVE_FRAME
) -> RunningAggregate:
    """Sum the values in the window frame."""
    return RunningAggregate(
        F.sum, lambda left, right: F.coalesce(left + right, left, right), value, frame
    )


def running_count(frame: tuple[int, int] = CUMULATIVE_FRAME) -> RunningAggregate:
    """Count the rows in the window frame. The default frame gives the row number."""
    return running_sum(F.lit(1), frame)


def running_max(
    value: Column, frame: tuple[int, int] = CUMULATIVE_FRAME
) -> RunningAggregate:
    """Take the maximum value in the window frame.

    Over `PRECEDING_FRAME`, a struct that starts with the sort columns gives the previous row.
    """
    return RunningAggregate(F.max, F.greatest, value, frame)


def running_min(
    value: Column, frame: tuple[int, int] = CUMULATIVE_FRAME
) -> RunningAggregate:
    """Take the minimum value in the window frame."""
    return RunningAggregate(F.min, F.least, value, frame)


@dataclass(frozen=True)
class HotGroups:
    """The skewed groups of `columns`. `slices` maps each group's hash to the number of slices it is split into."""

    columns: tuple[str, ...]
    slices: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, rows: DataFrame, *columns: str) -> "HotGroups":
        """Sample `rows` to estimate which groups exceed both `spark.quadflow.hotGroupRows` and `HOT_ROW_FRACTION`.

        `rows` is counted and scanned, so pass a materialized table whose groups are at least as large as those of the
        DataFrame to be split. Each group gets enough slices to bring them below the threshold, rounded up to a power
        of two.
        """
        row_count = rows.count()
        threshold = max(
            int(rows.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))),
            row_count * HOT_ROW_FRACTION,
        )
        if row_count <= threshold:
            return cls(columns)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / threshold)
        sample_counts = (
            rows.sample(fraction, seed=1)
            .groupBy(F.xxhash64(*columns).alias("hash"))
            .count()
        )
        hot_groups = (
            sample_counts.select(
                "hash", (F.col("count") / (threshold * fraction)).alias("excess")
            )
            .filter("excess > 1")
            .collect()
        )
        return cls(
            columns,
            {row.hash: 2 ** math.ceil(math.log2(row.excess)) for row in hot_groups},
        )

    def __bool__(self) -> bool:
        return bool(self.slices)

    def named(self, *columns: str) -> "HotGroups":
        """Return the same groups for a DataFrame whose key columns have different names."""
        return replace(self, columns=columns)

    def join(self, rows: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join on `columns` to a DataFrame with few rows per group. `how` must be `inner` or a left join type."""
        rows, other, salt_keys = self.spread(rows, other)
        return rows.join(other, [*self.columns, *salt_keys], how).drop(*salt_keys)

    def spread(
        self, rows: DataFrame, other: DataFrame, salt_column: str = "salt"
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt the hot groups of `rows` and replicate the matching rows of `other` for each salt value.

        Returns both DataFrames and the additional join keys.
        """
        if not self:
            return rows, other, []
        salt_values = F.sequence(F.lit(0), self._slice_count() - 1)
        return (
            self._salted(rows, salt_column),
            other.withColumn(salt_column, F.explode(salt_values)),
            [salt_column],
        )

    def partitioned(self, rows: DataFrame) -> DataFrame:
        """Repartition and sort `rows` for `join`. Persist the result to join it repeatedly without reshuffling."""
        keys = [*self.columns, "salt"] if self else self.columns
        return (
            (self._salted(rows, "salt") if self else rows)
            .repartition(*keys)
            .sortWithinPartitions(*keys)
        )

    def colocate(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by `keys` if no group is hot, so a finer-grained aggregation and `running` share one shuffle."""
        return rows if self else rows.repartition(*keys)

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row, using a broadcast join for hot groups and a window for the rest."""
        window = Window.partitionBy(*self.columns)
        totals = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        if not self:
            return rows.withColumns(totals)
        is_hot = self._slice_count() > 1
        hot_rows = rows.filter(is_hot).withColumn("hot_group", F.struct(*self.columns))
        hot_totals = hot_rows.groupBy("hot_group").agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )
        joined = hot_rows.join(F.broadcast(hot_totals), "hot_group").drop("hot_group")
        return rows.filter(~is_hot).withColumns(totals).unionByName(joined)

    def running(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        descending: bool = False,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add running aggregates partitioned by `keys` and sorted by `order_by`. `keys` must include `columns`."""
        direction = F.desc if descending else F.asc
        window = Window.orderBy(*map(direction, order_by))
        if not self:
            return rows.withColumns(
                _build_window_columns(window.partitionBy(*keys), aggregates)
            )
        materialized = materialize(rows)
        is_hot = self._slice_count() > 1
        num_slices = sum(self.slices.values())
        cold_rows = materialized.filter(~is_hot).withColumns(
            _build_window_columns(window.partitionBy(*keys), aggregates)
        )
        # Range boundaries come from a sample, so materialize the slices before two branches of the plan rely on them.
        range_partitioned = materialized.filter(is_hot).repartitionByRange(
            num_slices, *keys, *map(direction, order_by)
        )
        sliced = materialize(
            range_partitioned.withColumn("slice", F.spark_partition_id())
        )
        return cold_rows.unionByName(
            _compute_running_by_slice(sliced, num_slices, keys, window, aggregates)
        )

    def _salted(self, rows: DataFrame, salt_column: str) -> DataFrame:
        """Salt rows by partition id, which keeps a hot group as widely distributed as it already is.

        Unlike a row hash, this also spreads exact duplicates. Unlike a random salt, it is stable across task retries.
        """
        if salt_column in rows.columns:
            return rows
        return rows.withColumn(
            salt_column, F.spark_partition_id() % self._slice_count()
        )

    def _slice_count(self) -> Column:
        hashes_by_count = defaultdict(list)
        for group_hash, count in self.slices.items():
            hashes_by_count[count].append(f"{group_hash}L")
        hash_expr = f"xxhash64({', '.join(self.columns)})"
        cases = " ".join(
            f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {count}"
            for count, hashes in hashes_by_count.items()
        )
        return F.expr(f"CASE {cases} ELSE 1 END")


def skew_join(
    left: DataFrame, right: DataFrame, *on: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized, possibly skewed `left` table to a `right` side with few rows per join key."""
    return HotGroups.find(left, *on).join(left, right, how)


def skew_join_many(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
    """Inner join two materialized tables, either of which may be skewed."""
    hot_left = HotGroups.find(left, *on)
    hot_right = HotGroups.find(right, *on)
    left, right, left_salt = hot_left.spread(left, right, "left_salt")
    right, left, right_salt = hot_right.spread(right, left, "right_salt")
    return left.join(right, [*on, *left_salt, *right_salt]).drop(
        *left_salt, *right_salt
    )


def _build_window_columns(
    window: WindowSpec, aggregates: dict[str, RunningAggregate]
) -> dict[str, Column]:
    return {
        name: spec.aggregate(spec.value).over(window.rowsBetween(*spec.frame))
        for name, spec in aggregates.items()
    }


def _compute_running_by_slice(
    sliced: DataFrame,
    num_slices: int,
    keys: Sequence[str],
    window: WindowSpec,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Aggregate within each slice, then merge in partial results from the group's other slices (one row per slice)."""
    slice_totals = sliced.groupBy(*keys, "slice").agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    carryover_specs = {
        f"carried_{name}": spec._replace(
            value=F.col(name),
            frame=UNBOUNDED_FRAME if spec.frame == UNBOUNDED_FRAME else PRECEDING_FRAME,
        )
        for name, spec in aggregates.items()
    }
    carryover = slice_totals.withColumns(
        _build_window_columns(
            Window.partitionBy(*keys).orderBy("slice"), carryover_specs
        )
    ).drop(*aggregates)

    # The explicit partition count stops AQE from coalescing well-compressed slices, and the left join stops it from
    # broadcasting them.
    partials = sliced.repartition(num_slices, *keys, "slice").withColumns(
        _build_window_columns(window.partitionBy(*keys, "slice"), aggregates)
    )
    merged = {
        name: (
            F.col(f"carried_{name}")
            if spec.frame == UNBOUNDED_FRAME
            else spec.merge(F.col(name), F.col(f"carried_{name}"))
        )
        for name, spec in aggregates.items()
    }
    return (
        partials.join(carryover, [*keys, "slice"], "left")
        .withColumns(merged)
        .drop("slice", *carryover_specs)
    )
