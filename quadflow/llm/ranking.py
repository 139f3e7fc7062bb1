"""Distributed ranking, used to apply a plan computed from a histogram to the full dataset."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, group_col: str) -> dict[int, int]:
    """Collect the row count for each value of an integer column. The caller must ensure its cardinality is low."""
    return dict(df.groupBy(group_col).count().collect())


def rank_within(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    group_sizes: Mapping[int, int],
) -> DataFrame:
    """Add a contiguous, zero-based `rank` within each group, in an order determined only by `key_cols`.

    A group of n rows is hashed into sqrt(n) buckets. Rows are numbered within each bucket and offset by the bucket's
    start within the group, so no window partition has much more than sqrt(n) rows. `df` must be materialized and
    `group_sizes` must be its `histogram`.
    """
    bucket_counts = [(group_id, isqrt(size)) for group_id, size in group_sizes.items()]
    bucketed = df.join(
        _create_broadcast_table(df.sparkSession, [group_col, "buckets"], bucket_counts),
        group_col,
    )
    bucketed = bucketed.withColumn("bucket", F.pmod(F.xxhash64(*key_cols), "buckets"))
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("bucket")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy(group_col, "bucket")
        .count()
        .select(group_col, "bucket", preceding_count.alias("rank"))
    )
    rank = (
        F.col("rank")
        + F.row_number().over(
            Window.partitionBy(group_col, "bucket").orderBy(*key_cols)
        )
        - 1
    )
    return (
        bucketed.join(bucket_offsets, [group_col, "bucket"])
        .withColumn("rank", rank)
        .drop("bucket", "buckets")
    )


def assign_to_runs(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    runs: Sequence[tuple[int, ...]],
    field_names: Sequence[str],
) -> DataFrame:
    """Assign each group's rows to runs by rank, adding the run's fields and the row's `rank` within the run.

    Each run is a tuple of a group value, a positive row count and values for `field_names`. Runs must cover all rows.

    This is a binned range join: each group's ranks are split into as many equal-width bins as it has runs, and a row is
    joined only to the runs that overlap its bin. This yields a few pairs per row, even if a group has a million runs.
    """
    runs_by_group = defaultdict(list)
    for group_id, *run in runs:
        runs_by_group[group_id].append(run)
    group_sizes = {
        group_id: sum(count for count, *_ in group_runs)
        for group_id, group_runs in runs_by_group.items()
    }
    strides = {
        group_id: -(-group_sizes[group_id] // len(group_runs))
        for group_id, group_runs in runs_by_group.items()
    }
    intervals = [
        (group_id, *interval)
        for group_id, group_runs in runs_by_group.items()
        for interval in _split_runs_by_stride(group_runs, strides[group_id])
    ]

    spark = df.sparkSession
    plan = _create_broadcast_table(
        spark, [group_col, "stretch", "from_rank", "to_rank", *field_names], intervals
    )
    ranked = rank_within(df, group_col, key_cols, group_sizes)
    ranked = ranked.join(
        _create_broadcast_table(spark, [group_col, "stride"], list(strides.items())),
        group_col,
    )
    joined = ranked.withColumn("stretch", F.expr("rank div stride")).join(
        plan, [group_col, "stretch"]
    )
    assigned = joined.filter("from_rank <= rank AND rank < to_rank").withColumn(
        "rank", F.expr("rank - from_rank")
    )
    return assigned.drop("stride", "stretch", "from_rank", "to_rank")


def _split_runs_by_stride(
    runs: Sequence[Sequence[int]], stride: int
) -> Iterator[tuple[int, ...]]:
    """Yield the bin index, the run's rank range and the run's fields for each bin that a run overlaps."""
    start_rank = 0
    for count, *fields in runs:
        for bin_index in range(
            start_rank // stride, (start_rank + count - 1) // stride + 1
        ):
            yield bin_index, start_rank, start_rank + count, *fields
        start_rank += count


def _create_broadcast_table(
    spark: SparkSession, column_names: Sequence[str], rows: Sequence[tuple[int, ...]]
) -> DataFrame:
    columns = {
        name: pa.array([row[index] for row in rows], pa.int64())
        for index, name in enumerate(column_names)
    }
    return F.broadcast(spark.createDataFrame(pa.table(columns)))
