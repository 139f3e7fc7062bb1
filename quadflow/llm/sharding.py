"""Best-fit-decreasing bin packing of groups of rows into fixed-capacity shards, without splitting any group.

The packing is planned on a histogram of group sizes and applied by rank, so groups are never collected to the driver.
Sizes are rounded up to `SIZE_BITS` significant bits. This limits the histogram to about 100,000 entries for any input,
wastes less than 0.05% of the space and never overfills a shard.
"""

from bisect import bisect_left
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.llm.ranking import assign_to_runs, histogram, rank_within
from quadflow.llm.rows import unwrap_rows, wrap_rows
from quadflow.llm.sorted_tree import SortedTree
from quadflow.operators.skew import skew_join
from quadflow.sources.scratch import materialize, release

SIZE_BITS = 12


class Placement(NamedTuple):
    """An assignment of a number of `groups` of the same `size` to a `shard`."""

    size: int
    groups: int
    shard: int


def assign_shards(
    documents: DataFrame,
    size_col: Column,
    group_col: Column,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add `shard` and `slot` (position in the shard), both contiguous from 0. Rows in the same group share a shard.

    Pass either the shard `capacity`, in the units of `size_col`, or the number of `shards`. The latter searches for the
    smallest capacity that fits in that many shards, which makes them nearly equal in size. A group that exceeds the
    capacity gets its own shard. Tie-breaking between groups and slot order use hashes of the group key and `doc_id`, so
    each shard is in pseudorandom order and the result is independent of the input partitioning.

    Sizes that are null or below 1 count as 1, and null group keys form a single group. Duplicate rows and rows with a
    null `doc_id` each get a slot. Existing columns are preserved unless an output column has the same name. Empty input
    returns no rows.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    group_key = F.struct(group_col.alias("value"))
    row_size = F.greatest(size_col.cast("long"), F.lit(1))
    rows = materialize(
        wrap_rows(documents, "doc_id", group_key.alias("key"), row_size.alias("size"))
    )
    groups = materialize(
        rows.groupBy("key").agg(_round_up(F.sum("size")).alias("size"))
    )

    size_counts = histogram(groups, "size")
    placements = best_fit_decreasing(
        size_counts, capacity or least_capacity(size_counts, shards)
    )
    group_shards = materialize(
        assign_to_runs(groups, "size", ["key"], placements, ["shard"]).select(
            "key", "shard"
        )
    )
    assigned = materialize(
        skew_join(rows, group_shards, "key").select("row", "doc_id", "shard")
    )
    release(rows, groups, group_shards)

    ranked = rank_within(assigned, "shard", ["doc_id"], histogram(assigned, "shard"))
    return unwrap_rows(ranked, shard=F.col("shard").cast("int"), slot=F.col("rank"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order gives rows in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def best_fit_decreasing(
    size_counts: Mapping[int, int], capacity: int
) -> list[Placement]:
    """Assign each group, largest first, to the shard with the least free space that fits it, or to a new shard.

    The chosen shard remains the best fit for the next group of the same size, so as many as fit are assigned at once.
    """
    shards_by_free_space = SortedTree()
    num_shards = 0
    placements = []
    for size, remaining in sorted(size_counts.items(), reverse=True):
        while remaining:
            free_space, shard = shards_by_free_space.pop_at_least((size, 0)) or (
                max(capacity, size),
                num_shards,
            )
            num_placed = min(remaining, free_space // size)
            placements.append(Placement(size, num_placed, shard))
            shards_by_free_space.add((free_space - num_placed * size, shard))
            num_shards = max(num_shards, shard + 1)
            remaining = remaining - num_placed
    return placements


def least_capacity(size_counts: Mapping[int, int], shards: int) -> int:
    """Find a capacity at which `best_fit_decreasing` needs at most `shards` shards, but needs more at one unit less."""

    def is_feasible(capacity: int) -> bool:
        return all(
            placement.shard < shards
            for placement in best_fit_decreasing(size_counts, capacity)
        )

    # Groups larger than the average shard each fill their own shard. Splitting the rest evenly gives a lower bound.
    remaining_size = sum(size * count for size, count in size_counts.items())
    remaining_shards = shards
    for size, count in sorted(size_counts.items(), reverse=True):
        if size * remaining_shards <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        remaining_shards = remaining_shards - count
    low = max(1, -(-remaining_size // remaining_shards))
    step = 1
    while not is_feasible(low + step - 1):
        low, step = low + step, step * 4
    return low + bisect_left(range(low, low + step - 1), True, key=is_feasible)


def _round_up(size: Column) -> Column:
    excess_bits = F.greatest(F.length(F.bin(size)) - SIZE_BITS, F.lit(0))
    return size + F.pmod(-size, F.pow(F.lit(2), excess_bits).cast("long"))
