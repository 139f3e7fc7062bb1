"""Scalability tests for skew handling, scan pruning and avoiding Python UDFs."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quadflow.operators import changes, temporal
from quadflow.operators.lookup import Lookup
from quadflow.operators.skew import (
    PRECEDING_FRAME,
    HOT_ROWS_SETTING,
    UNBOUNDED_FRAME,
    HotGroups,
    running_count,
    running_max,
    skew_join_many,
)
from quadflow.plans.catalog import PLANS
from quadflow.sources.inputs import read_settings, read_table
from quadflow.store import Store
from tests.builders import SHELF_KEY, make_entry, frame, log, rows
from tests.sessions import create_session

ROW_COUNT = 30_000


@pytest.fixture
def skewed(large):
    """Create a DataFrame where one key has a third of the rows, with AQE partition coalescing disabled."""
    large.conf.set(HOT_ROWS_SETTING, "1000")
    large.conf.set("spark.sql.shuffle.partitions", "16")
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return large.range(ROW_COUNT, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 10) AS key"
    )


def get_max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_distributes_hot_key_with_duplicate_rows(skewed, how):
    keys_df = skewed.select("key")
    counts_df = (
        skewed.groupBy("key")
        .count()
        .filter(f"key % 2 {'=' if how == 'left_anti' else '<>'} 0")
    )
    joined_df = HotGroups.find(keys_df, "key").join(keys_df, counts_df, how)
    assert rows(joined_df) == rows(keys_df.join(counts_df, "key", how))
    assert get_max_partition_rows(joined_df) < ROW_COUNT / 6


def test_join_distributes_hot_keys_from_both_sides(skewed):
    left_df = skewed.selectExpr("if(key < 0, 1, id) AS key", "id AS one")
    right_df = skewed.selectExpr("if(key < 0, 2, id) AS key", "id AS other")
    joined_df = skew_join_many(left_df, right_df, "key")
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    assert get_max_partition_rows(joined_df) < ROW_COUNT / 4


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_distribute_hot_key(skewed, descending):
    aggregates = {
        "rank": running_count(),
        "size": running_count(UNBOUNDED_FRAME),
        "before": running_max(F.col("id"), PRECEDING_FRAME),
    }
    result_df = HotGroups.find(skewed, "key").running(
        skewed, ["key"], ["id"], descending, **aggregates
    )
    window = Window.partitionBy("key").orderBy(F.desc("id") if descending else "id")
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        F.count("*").over(window.rowsBetween(*UNBOUNDED_FRAME)),
        F.max("id").over(window.rowsBetween(*PRECEDING_FRAME)),
    )
    assert rows(result_df, "id", "key", *aggregates) == rows(expected_df)
    assert get_max_partition_rows(result_df.filter("rank > 0")) < ROW_COUNT / 6


def test_group_totals_keep_hot_key_distributed(skewed):
    result_df = HotGroups.find(skewed, "key").with_totals(skewed, least=F.min("id"))
    assert rows(result_df) == rows(
        skewed.withColumn("least", F.min("id").over(Window.partitionBy("key")))
    )
    assert get_max_partition_rows(result_df.filter("least >= 0")) < ROW_COUNT / 6


def test_slice_count_scales_with_hot_group_size(skewed):
    df = skewed.selectExpr("if(id % 20 = 1, -2, key) AS key")
    assert sorted(HotGroups.find(df, "key").slices.values()) == [2, 16]


def test_hot_key_stays_distributed_with_broadcast_and_coalescing_enabled(skewed):
    for setting in (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.coalescePartitions.enabled",
    ):
        skewed.sparkSession.conf.unset(setting)
    result_df = HotGroups.find(skewed, "key").running(
        skewed, ["key"], ["id"], rank=running_count()
    )
    assert (
        get_max_partition_rows(result_df.filter("key < 0 AND rank > 0")) < ROW_COUNT / 6
    )


def test_lookup_is_broadcast_only_below_threshold(spark, large, store, capsys):
    store.log.add(log(spark, make_entry(1), make_entry(2, "store:books/other")))
    for session, is_broadcast in [(spark, True), (large, False)]:
        log_df = session.read.parquet(store.log.path)
        result_df = Lookup.of(
            frame(session, "resource_key string", [(SHELF_KEY,)]), "resource_key"
        ).restrict(log_df)
        plan = get_physical_plan(result_df, capsys)
        assert ("BroadcastHashJoin" in plan) == is_broadcast
        assert rows(result_df, "seq") == [(1,)]


def count_scanned_rows(df) -> int:
    """Collect the DataFrame and return the number of rows read by its file scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(index).metrics().apply("numOutputRows").value()
        for index in range(leaves.size())
    )


def test_lookup_scan_size_stays_bounded_as_log_grows(spark, tmp_path):
    session = create_session(spark, {"spark.sql.adaptive.enabled": "false"})
    scanned_rows = []
    lookup = Lookup.of(
        session.range(300).selectExpr("concat('r', id * 7) AS resource_key"),
        "resource_key",
    )
    for num_rows in (200_000, 2_000_000):
        entries = session.range(num_rows).selectExpr(
            "id AS seq", "'r' || (id div 10) AS resource_key", "md5(hex(id)) AS o"
        )
        log_table = Store(session, str(tmp_path / str(num_rows))).log
        log_table.seed(entries)
        assert log_table.read(lookup).count() == 3000
        scanned_rows.append(count_scanned_rows(log_table.read(lookup)))
    assert scanned_rows[1] < 1.5 * scanned_rows[0] and scanned_rows[1] < 100_000


def test_max_value_series_handles_overlapping_intervals(large):
    rng = random.Random(3)
    starts = [rng.randrange(200) for _ in range(150)]
    ends = [None, *[start + rng.randint(1, 40) for start in starts[1:]]]
    intervals = [
        ("r", value, *interval) for value, interval in enumerate(zip(starts, ends))
    ]
    intervals_df = frame(
        large, "resource_key string, value int, valid_from int, valid_to int", intervals
    )
    boundaries = sorted(
        {
            boundary
            for interval in intervals
            for boundary in interval[2:]
            if boundary is not None
        }
    )
    expected = [
        (
            boundary,
            max(
                (
                    value
                    for _, value, start, end in intervals
                    if start <= boundary < (end or 999)
                ),
                default=None,
            ),
        )
        for boundary in boundaries
    ]
    assert (
        rows(
            temporal.build_max_value_series(
                intervals_df, HotGroups.find(intervals_df, "resource_key")
            ),
            "since",
            "value",
        )
        == expected
    )


def test_to_entries_does_not_shuffle(spark, sample, capsys):
    entries = changes.to_entries(
        read_table(spark, sample, "change_records"), read_settings(spark, sample)
    )
    assert "Exchange" not in get_physical_plan(entries, capsys)


@pytest.mark.parametrize(
    ("name", "shuffles", "pushed", "columns"),
    [
        ("extract_quads", 0, "In(topic,", "seq topic resource_key payload"),
        ("locate_resources", 1, "IsNotNull(resource_key)", "topic resource_key"),
        ("approx_delay_quantiles", 1, "In(topic,", "topic ts arrived_at"),
        (
            "approx_active_resources",
            2,
            "IsNotNull(resource_key)",
            "topic ts resource_key",
        ),
        (
            "order_conflicts",
            1,
            "IsNotNull(resource_key)",
            "seq topic ts arrived_at resource_key payload",
        ),
        (
            "state_as_of",
            1,
            "LessThanOrEqual(commit_ts",
            "seq resource_key commit_ts op s p o g",
        ),
        ("container_growth", 4, "EqualTo(g,", "seq resource_key commit_ts op s p o g"),
    ],
)
def test_plan_shape(large, sample, capsys, name, shuffles, pushed, columns):
    plan = get_physical_plan(PLANS[name](large, sample), capsys)
    (pushed_filters,), (read_schema,) = re.findall(
        "PushedFilters: .*", plan
    ), re.findall("ReadSchema: struct<(.*)>", plan)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert pushed in pushed_filters
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
