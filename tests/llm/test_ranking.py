"""Tests for ranking rows within groups and assigning them to runs."""

import random

from quadflow.llm.ranking import assign_to_runs, histogram, rank_within
from tests.builders import frame, rows


def test_ranks_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("id", "least(id % 10, 3) AS kind")
    sizes = histogram(df, "kind")
    ranked = rows(rank_within(df, "kind", ["id"], sizes), "kind", "rank", "id")
    assert [row[:2] for row in ranked] == sorted(
        (kind, rank) for kind in sizes for rank in range(sizes[kind])
    )
    assert (
        rows(
            rank_within(df.repartition(7), "kind", ["id"], sizes), "kind", "rank", "id"
        )
        == ranked
    )


def test_assigns_rows_to_runs_with_skewed_lengths(spark):
    rng = random.Random(1)
    runs = [
        (rng.randrange(3), rng.choice([1, 1, 2, 7, 400]), run_id)
        for run_id in range(200)
    ]
    kinds = [kind for kind, count, _ in runs for _ in range(count)]
    assigned_df = assign_to_runs(
        frame(spark, "id long, kind long", list(enumerate(kinds))),
        "kind",
        ["id"],
        runs,
        ["run"],
    )
    assert sorted(assigned_df.columns) == ["id", "kind", "rank", "run"]
    assert rows(assigned_df, "run", "rank", "kind") == [
        (run_id, rank, kind) for kind, n, run_id in runs for rank in range(n)
    ]


def test_scales_to_many_runs_in_one_group(spark):
    # Joining every row to every run in its group would produce 30 billion pairs.
    runs = [(0, 3, run_id) for run_id in range(100_000)]
    assigned_df = assign_to_runs(
        spark.range(300_000).selectExpr("id", "0L AS kind"),
        "kind",
        ["id"],
        runs,
        ["run"],
    )
    assert rows(
        assigned_df.selectExpr("count(*)", "count(DISTINCT run, rank)", "max(rank)")
    ) == [(300_000, 300_000, 2)]
