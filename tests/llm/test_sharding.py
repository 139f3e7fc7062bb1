"""Tests for sharding invariants, with the sorted tree and plan checked against list-based implementations."""

import math
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quadflow.llm import queries, sharding
from quadflow.llm.sorted_tree import SortedTree
from tests.builders import rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    documents,
    make_edge_case_rows,
    run_reference_query,
    with_conflicting_columns,
)


def collect_and_validate_shards(assigned_rows: list, group_col: str) -> dict[int, list]:
    shards = defaultdict(list)
    for row in assigned_rows:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(len(shards)))
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    assert len({(row[group_col], row.shard) for row in assigned_rows}) == len(
        {row[group_col] for row in assigned_rows}
    )
    return shards


def get_shard_loads(placements: list[sharding.Placement]) -> list[int]:
    loads = Counter()
    for size, num_groups, shard in placements:
        loads[shard] += size * num_groups
    return [loads[shard] for shard in range(len(loads))]


def test_tree_matches_sorted_list_and_stays_balanced():
    rng = random.Random(1)
    tree = SortedTree()
    keys = []
    for step in range(6000):
        if rng.random() < 0.6:
            insort(keys, key := rng.choice([step, rng.randrange(6000)]))
            tree.add(key)
        else:
            index = bisect_left(keys, bound := rng.randrange(6500))
            assert tree.pop_at_least(bound) == (
                keys.pop(index) if index < len(keys) else None
            )
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_naive_best_fit_decreasing(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, rng.randint(1, 70)) for _ in range(200)]
    capacity = rng.randint(30, 200)
    shards = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in shards if load + size <= capacity]:
            shards[shards.index(max(candidate_loads))] += size
        else:
            shards.append(size)
    assert (
        get_shard_loads(sharding.best_fit_decreasing(Counter(sizes), capacity))
        == shards
    )


def test_isolates_oversized_group_and_balances_remaining_shards():
    counts = {10**12: 1} | {size: 10**6 for size in range(1, 2000)}
    oversized_load, *other_loads = get_shard_loads(
        sharding.best_fit_decreasing(counts, sharding.least_capacity(counts, 16))
    )
    assert (
        oversized_load == 10**12
        and len(other_loads) == 15
        and max(other_loads) - min(other_loads) < 16
    )


def test_splits_sample_into_sixteen_balanced_shards(spark, sample):
    assigned_rows = queries.balanced_shards(spark, sample).collect()
    texts = [
        (doc_id, text.encode())
        for doc_id, text in run_reference_query(
            sample, "SELECT doc_id, text FROM documents"
        )
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert sorted(row[:4] for row in assigned_rows) == expected
    sizes = [
        sum(row.size for row in shard)
        for shard in collect_and_validate_shards(assigned_rows, "text_crc32").values()
    ]
    assert len(sizes) == 16 and max(sizes) < 1.01 * min(sizes)


def test_fixed_capacity_shards_are_minimal_deterministic_and_written_in_slot_order(
    large, tmp_path
):
    df = large.range(900).selectExpr(
        "id AS doc_id", "id % 300 AS site", "4000 + id * 7 AS bytes"
    )
    assigned_df = sharding.assign_shards(
        df, F.col("bytes"), F.col("site"), capacity=1_000_000
    )
    shards = collect_and_validate_shards(assigned_df.collect(), "site")
    assert len(shards) == 7 and all(
        sum(row.bytes for row in shard) <= 1_000_000 for shard in shards.values()
    )
    reassigned_df = sharding.assign_shards(
        df.repartition(5), F.col("bytes"), F.col("site"), capacity=1_000_000
    )
    assert rows(assigned_df) == rows(reassigned_df)

    sharding.write_shards(assigned_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(len(shards[3])))


def test_assigns_slot_to_each_edge_case_row(spark):
    df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "shard", "slot"
    )
    assigned_df = sharding.assign_shards(
        df, F.octet_length("text"), F.col("text"), shards=16
    )
    assert_preserves_conflicting_columns(assigned_df)
    assert rows(assigned_df, "doc_id", "text") == rows(df, "doc_id", "text")
    assert len(collect_and_validate_shards(assigned_df.collect(), "text")) == len(
        {text for _, text in make_edge_case_rows()}
    )
    assert (
        sharding.assign_shards(df.limit(0), F.lit(1), F.col("text"), shards=16).count()
        == 0
    )
