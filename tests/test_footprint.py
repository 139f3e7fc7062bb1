"""Tests for job shuffle and write volumes and per-task load."""

import pytest

from quadflow.jobs import balance, stages
from quadflow.operators import state
from quadflow.operators.lookup import BROADCAST_BYTES_SETTING, Lookup
from quadflow.sources.inputs import read_log
from quadflow.sources.splits import DEFAULT_SPLIT_BYTES, small_splits
from quadflow.store import Store
from quadflow.streaming import replay
from tests.builders import (
    VOCABULARY,
    SETTINGS,
    timestamp_at,
    make_change_record,
    make_entry,
    frame,
    log,
    records,
    rows,
)
from tests.metrics import measured_stages, max_mean_per_task, total
from tests.sessions import create_session


@pytest.fixture
def roomy(spark):
    """Create a session that scans a table in one task by default and limits broadcasts to a few kilobytes."""
    settings = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return create_session(spark, settings | {BROADCAST_BYTES_SETTING: "8000"})


def generate_log_entries(session, num_rows: int = 20_000):
    """Generate synthetic log entries, 50 per resource, with incompressible object values."""
    columns = (
        "id AS seq",
        "'store:books/' || (id div 50) AS resource_key",
        "timestamp_ntz'2024-01-01' AS commit_ts",
    )
    quad = (
        "'<s>' AS s",
        "'<p>' AS p",
        "'<' || sha2(hex(id), 512) || '>' AS o",
        f"'{VOCABULARY.user_graph}' AS g",
    )
    return session.range(num_rows, numPartitions=24).selectExpr(
        *columns, "'A' AS op", *quad
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2100, 8000, 10**6])
def test_lookup_is_exact_for_any_broadcast_threshold(roomy, broadcast_bytes):
    roomy.conf.set(BROADCAST_BYTES_SETTING, broadcast_bytes)
    df = roomy.range(12_000).selectExpr(
        "id", "if(id < 4, NULL, string(id div 2)) AS key"
    )
    lookup = Lookup.of(df.filter("id % 6 = 0").select("key"), "key")
    matched_ids = [row_id for row_id in range(4, 12_000) if row_id % 6 < 2]
    assert [row[0] for row in rows(lookup.restrict(df), "id")] == matched_ids
    assert [row[0] for row in rows(lookup.exclude(df), "id")] == sorted(
        set(range(12_000)) - set(matched_ids)
    )


@pytest.mark.parametrize(
    ("old", "new"),
    [([1, 2], [None, 3, 3, 4]), ([None, 2, 4], [1, 3, 3]), ([1], [None])],
)
def test_ledger_applies_only_new_rows_regardless_of_seq_order(spark, store, old, new):
    ledger, applied = store.ledger("test", "seq"), []
    for seqs in (old, old + new, old + new):
        input_df = frame(spark, "seq bigint", [(seq,) for seq in seqs])
        ledger.once(
            input_df, lambda batch, _: applied.append([row[0] for row in rows(batch)])
        )
    assert applied == [old, new]


@pytest.fixture
def backlog(roomy, tmp_path):
    """Create 2,400 synthetic records in 24 files, with highly compressible keys and payloads of at least 2 KB."""
    change_records = [
        make_change_record(seq, f"store:books/{'long' * 500}/{seq % 40}", str(seq), seq)
        for seq in range(2400)
    ]
    records(roomy, *change_records).repartition(24).write.parquet(
        str(tmp_path / "backlog")
    )
    return roomy.read.parquet(str(tmp_path / "backlog"))


@pytest.mark.parametrize(
    ("own", "used"), [(None, 2**24), ("1GB", 2**24), ("64k", 2**16)]
)
def test_small_splits_restores_config_when_outermost_context_exits(spark, own, used):
    config_key = "spark.sql.files.maxPartitionBytes"
    session = create_session(spark, {config_key: own} if own else {})
    with pytest.raises(KeyError), small_splits(session):
        with small_splits(session):
            pass
        assert session.conf.get(config_key) == str(used)
        raise KeyError
    assert session.conf.get(config_key, None) == own


def test_apply_changes_does_not_read_uncompressed_copy(roomy, backlog):
    with measured_stages(roomy) as stage_metrics:
        stages.apply_changes(backlog, SETTINGS, store := Store(roomy))
    assert (
        store.log.read().count() == 2400
        and total(stage_metrics, "inputBytes") < 2400 * 2000
    )


def test_reconciliation_distributes_files_across_tasks(roomy, backlog):
    with measured_stages(roomy) as stage_metrics:
        assert rows(
            balance.reconcile_stage_counts(backlog, SETTINGS, Store(roomy)),
            "received",
            "lost",
        ) == [(2400, 2400)]
    assert max_mean_per_task(stage_metrics, "inputRecords") <= 600


@pytest.fixture
def split_sizes(roomy, monkeypatch):
    """Return a helper that patches a function to record the session's file split size on each call."""

    def spy_on(target, name: str) -> set[str]:
        observed_sizes = set()
        original = getattr(target, name)

        def wrapper(*args, **kwargs):
            observed_sizes.add(roomy.conf.get("spark.sql.files.maxPartitionBytes"))
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return observed_sizes

    return spy_on


def test_process_backlog_uses_small_splits_for_key_lookups(
    roomy, properties_file, split_sizes
):
    observed_sizes = split_sizes(Lookup, "of")
    stages.process_backlog(
        records(roomy, make_change_record(1)), properties_file, Store(roomy)
    )
    assert observed_sizes == {str(DEFAULT_SPLIT_BYTES)}


def test_publish_does_not_read_uncompressed_copy_of_events(roomy, backlog):
    entries = log(
        roomy, *[make_entry(1, key) for (key,) in set(rows(backlog, "resource_key"))]
    )
    store = Store(roomy)
    with measured_stages(roomy) as stage_metrics:
        stages.publish(backlog, entries, SETTINGS, store)
    assert (
        store.topics.events.read().count() == 2400
        and total(stage_metrics, "inputBytes") < 2400 * 4000
    )


def test_rebuild_uses_small_splits_for_log_replay(roomy, split_sizes):
    store = Store(roomy)
    store.log.add(generate_log_entries(roomy))
    observed_sizes = split_sizes(store.cache, "put")
    stages.rebuild_snapshots(generate_log_entries(roomy), store.log, store, "all")
    assert (
        observed_sizes == {str(DEFAULT_SPLIT_BYTES)}
        and store.cache.snapshots().count() == 20_400
    )


def test_range_partitioning_does_not_change_snapshots(roomy, awkward):
    entries = read_log(roomy, awkward)
    assert rows(state.snapshots(entries, ranged=True)) == rows(state.snapshots(entries))


def test_rebuild_of_many_resources_shuffles_entries_once(roomy):
    store = Store(roomy)
    store.log.seed(generate_log_entries(roomy))
    with measured_stages(roomy) as stage_metrics:
        stages.rebuild_snapshots(
            generate_log_entries(roomy, 15_000), store.log, store, "most"
        )
    assert (
        store.cache.snapshots().count() == 15_300
        and total(stage_metrics, "shuffleWriteRecords") < 20_000
    )


def test_replay_queries_use_small_splits(roomy, split_sizes):
    store = Store(roomy)
    observed_sizes = split_sizes(replay, "catch_up")
    replay.replay(records(roomy, make_change_record(1)), store, store.topics.changes)
    assert observed_sizes == {str(DEFAULT_SPLIT_BYTES)}
