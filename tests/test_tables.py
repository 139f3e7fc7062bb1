"""Tests for table storage: idempotent, atomic and concurrent writes."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from quadflow.operators.lookup import Lookup
from quadflow.sources import commits, files
from quadflow.sources.commits import ConcurrentWriteError
from quadflow.sources.scratch import materialize, release, scratch_scope, shared_folder
from quadflow.sources.tables import SEED, KeyedTable, Table
from tests.builders import frame, rows

SCHEMA = "name string, value int"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), SCHEMA, identity=["name"])


def values(spark, **values_by_name: int):
    return frame(spark, SCHEMA, list(values_by_name.items()))


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("name", "string"), ("value", "int")]
    assert table.read().isEmpty()


def test_batch_writes_are_idempotent(spark, table):
    table.add(values(spark, a=1), "first")
    table.add(values(spark, a=2), "first")
    table.add(values(spark, a=3), "second")
    assert rows(table.read()) == [("a", 1), ("a", 3)]
    assert rows(table.read_batch("second")) == [("a", 3)]


def test_unlabeled_writes_are_deduplicated_by_identity_columns(spark, table):
    table.add(frame(spark, SCHEMA, [("a", 1), (None, 1)]))
    table.add(frame(spark, "name string", [("a",), (None,), ("b",)]))
    assert rows(table.read()) == [(None, 1), ("a", 1), ("b", None)]


def test_only_a_new_table_is_seeded(spark, table):
    table.seed(values(spark, a=1))
    table.seed(values(spark, b=2))
    assert rows(table.read()) == [("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.add(values(spark, a=1))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "if(id < 3, 0, raise_error('no')) AS value"
    )
    for write in (table.add, table.replace):
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            write(failing_df)
    assert rows(table.read()) == [("a", 1)]


def test_table_can_be_overwritten_with_its_own_rows(spark, table):
    table.add(values(spark, a=1, b=2))
    old_df = table.read()
    old_folders = table.live_folders()
    table.replace(table.read().filter("value > 1"))
    assert rows(table.read()) == [("b", 2)]
    assert rows(old_df) == [("a", 1), ("b", 2)]
    assert table.superseded_folders() == old_folders


def test_overwrite_fails_and_preserves_concurrent_commit(spark, table):
    with pytest.raises(ConcurrentWriteError):
        table.replace(values(spark, a=1), check=lambda _: table.add(values(spark, b=2)))
    assert rows(table.read()) == [("b", 2)]


def test_add_each_commits_one_batch_at_a_time(spark, table):
    labels = table.add_each(values(spark, a=10, b=9), F.col("value"), str)
    assert [(label, table.read().count()) for label in labels] == [("9", 1), ("10", 2)]
    assert list(table.add_each(values(spark, a=10, c=11), F.col("value"), str)) == [
        "11"
    ]


def test_keyed_table_keeps_latest_row_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, ["name"], fold_after=2)
    table.add(values(spark, a=0, b=0, c=0))
    for batch_id in (4, 3, 2, 1, 3):
        table.add(values(spark, a=batch_id), f"batch-{batch_id}")
    assert rows(table.read()) == [("a", 1), ("b", 0), ("c", 0)]
    assert rows(table.read(Lookup.of(values(spark, a=9, c=9, d=9), "name"))) == [
        ("a", 1),
        ("c", 0),
    ]
    assert len(table.live_folders()) <= 3


def test_small_batches_neither_rewrite_a_large_seed_nor_list_old_commits(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, ["name"])
    table.seed(spark.range(100_000).selectExpr("string(id) AS name", "-1 AS value"))
    monkeypatch.setattr(
        files, "child_names", lambda *_: pytest.fail("the table's folder was listed")
    )
    for batch_id in range(101):
        table.add(
            frame(spark, SCHEMA, [(str(batch_id % 60), batch_id)]), f"batch-{batch_id}"
        )
        assert (
            table.live_commits()[0].label == SEED
            and len(table.live_commits()) <= 2 * table.fold_after
        )
    assert rows(table.read().filter("value >= 0"), "value") == [
        (batch_id,) for batch_id in range(41, 101)
    ]
    assert table.read().count() == 100_000 and len(table.labels()) < 70


def test_batch_labels_persist_across_overwrites_and_writers(spark, table):
    other_writer = Table(spark, table.path, SCHEMA)
    table.add(values(spark, a=1), "first")
    other_writer.replace(values(spark, b=2))
    table.add(values(spark, a=1), "first")
    other_writer.add(values(spark, a=1), "first")
    assert rows(table.read()) == [("b", 2)]


def test_stale_writer_finds_latest_commit_after_older_commits_expire(
    spark, table, monkeypatch
):
    monkeypatch.setattr(commits, "_TRUSTED_SECONDS", 0)
    table.add(values(spark, a=1))
    other_writer = Table(spark, table.path, SCHEMA)
    other_writer.add(values(spark, b=2))
    other_writer.replace(other_writer.read())
    shutil.rmtree(other_writer.superseded_folders()[-1])
    table.add(values(spark, c=3))
    assert rows(other_writer.read()) == [("a", 1), ("b", 2), ("c", 3)]


def test_release_deletes_only_materialized_results(spark, table):
    table.add(values(spark, a=1))
    materialized_df = materialize(spark.range(3))
    table_df = table.read()
    paths = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (materialized_df, table_df)
    ]
    release(materialized_df, table_df)
    assert [path.exists() for path in paths] == [False, True]


def test_intermediate_results_are_written_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    before_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_df = materialize(spark.range(3))
    after_df = materialize(spark.range(3))
    files_exist = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (before_df, scoped_df, after_df)
    ]
    assert files_exist == [True, False, True]
