"""Tests for the three batch stages: outputs, write ordering and idempotent reruns."""

import json
import os

import pytest
from pyspark.sql import functions as F
from quadflow import vocabulary as vocab
from quadflow.jobs import balance, stages
from quadflow.operators import changes
from quadflow.settings import Settings, SettingsError
from quadflow.sources.ledger import UnfinishedBatchError
from quadflow.sources.properties import write_properties
from quadflow.store import Cache
from tests.builders import (
    DESK_KEY,
    VOCABULARY,
    PROPERTIES,
    SETTINGS,
    SHELF_KEY,
    NO_DEBOUNCE_SETTINGS,
    timestamp_at,
    make_change_record,
    make_child_entry,
    make_entry,
    frame,
    make_containment_quad,
    log,
    records,
    rows,
)
from tests.faults import failing_commit

# Deliberately truncated to produce a malformed quad.
TRUNCATED_LISTING = make_containment_quad(SHELF_KEY, "c")[:-9]


def get_cached_children(store) -> list[tuple]:
    return rows(
        store.cache.snapshots().filter(F.col("p") == VOCABULARY.contains),
        "resource_key",
        "o",
    )


def test_each_topic_logs_only_its_own_graph_and_forwards_the_whole_record(spark, store):
    payload = f"{make_containment_quad(SHELF_KEY, 'child')}\r\n# note\n{make_containment_quad(SHELF_KEY, 'member', VOCABULARY.membership_graph)}\n<s> <p> <o> ."
    dfs_by_topic = {
        topic: records(spark, make_change_record(seq, payload=payload))
        for seq, topic in enumerate(vocab.CHANGE_TOPICS)
    }
    stages.apply_changes(changes.merge_topics(dfs_by_topic), SETTINGS, store)
    expected_log = [
        (0, "A", "<child>"),
        (1, "D", "<child>"),
        (2, "A", "<member>"),
        (3, "D", "<member>"),
    ]
    assert rows(store.log.read(), "seq", "op", "o") == expected_log
    assert (
        rows(store.topics.aggregate.read(), "resource_key", "payload")
        == [(SHELF_KEY, payload)] * 4
    )


def test_rejected_records_are_quarantined_with_all_fields(spark, store):
    input_records = [
        make_change_record(1, key=None, payload=None),
        make_change_record(
            2, payload=f"{make_containment_quad(SHELF_KEY, 'c')}\n{TRUNCATED_LISTING}"
        ),
        make_change_record(3, key="store:other/a"),
        make_change_record(4, payload=""),
    ]
    stages.apply_changes(records(spark, *input_records), SETTINGS, store)
    assert rows(store.quarantine.read()) == [
        (*input_records[0], "apply", "null_value", None, None, None),
        (*input_records[1], "apply", "bad_quads", 2, 1, None),
        (*input_records[2], "apply", "no_partition", None, None, None),
    ]
    assert store.log.read().isEmpty()
    assert rows(store.topics.aggregate.read(), "seq") == [(4,)]


def test_nothing_is_forwarded_when_log_commit_fails(spark, store):
    with failing_commit("/log/"):
        stages.apply_changes(records(spark, make_change_record(1)), SETTINGS, store)
    assert store.topics.aggregate.read().isEmpty()


def test_invalid_settings_fail_before_any_write(spark, store, tmp_path):
    incomplete_properties = PROPERTIES | {"store.partitions.other.data": "/data"}
    path = str(tmp_path / "faulty.properties")
    with pytest.raises(FileNotFoundError):
        stages.process_backlog(
            records(spark, make_change_record(1)),
            path,
            store,
            log(spark, make_entry(1)),
        )
    write_properties(spark, path, incomplete_properties)
    with pytest.raises(SettingsError):
        stages.process_backlog(
            records(spark, make_change_record(1)),
            path,
            store,
            log(spark, make_entry(1)),
        )
    with pytest.raises(SettingsError):
        stages.publish(
            records(spark, make_change_record(1)),
            log(spark, make_entry(1)),
            Settings.from_properties(incomplete_properties),
            store,
        )
    assert not os.path.exists(store.folder)


def test_debouncing_keeps_one_whole_record_per_resource_and_window(spark, store):
    requests = [
        make_change_record(2, payload=None),
        make_change_record(1, ts=3.999999, arrival=500),
        make_change_record(3, ts=4),
        make_change_record(4, key=None),
    ]
    stages.debounce_backlog(records(spark, *requests), SETTINGS, store)
    expected_rows = [
        (timestamp_at(0), 2, 2, None),
        (timestamp_at(4), 1, 3, make_containment_quad(SHELF_KEY, "c")),
    ]
    assert (
        rows(
            store.topics.cache.read(), "window_start", "record_count", "seq", "payload"
        )
        == expected_rows
    )
    assert rows(store.quarantine.read(), "seq", "stage", "reason") == [
        (4, "debounce", "no_key")
    ]


def test_all_records_pass_through_when_debounce_is_disabled(spark, store):
    stages.debounce_backlog(
        records(
            spark,
            make_change_record(1),
            make_change_record(2),
            make_change_record(3, key=None),
        ),
        NO_DEBOUNCE_SETTINGS,
        store,
    )
    assert rows(store.topics.cache.read(), "seq", "resource_key") == [
        (1, SHELF_KEY),
        (2, SHELF_KEY),
        (3, None),
    ]


def test_every_request_is_published_or_quarantined(spark, store):
    other_scheme_key = "other:books/shelf"
    http_key = "http://www.example.com/books/shelf"
    log_df = log(
        spark,
        *[
            make_entry(1, key)
            for key in (
                SHELF_KEY,
                DESK_KEY,
                other_scheme_key,
                http_key,
                "store:books/unasked",
            )
        ],
    )
    requests = [
        make_change_record(1),
        make_change_record(2, key=other_scheme_key),
        make_change_record(3, key=http_key),
        make_change_record(4, key="store:books/unknown"),
        make_change_record(5, key=DESK_KEY, payload=None),
        make_change_record(6, payload=TRUNCATED_LISTING),
    ]
    stages.publish(records(spark, *requests), log_df, SETTINGS, store)
    bodies = rows(store.topics.events.read(), "resource_key", "body")
    published_ids = [(key, json.loads(body)["id"]) for key, body in bodies]
    assert published_ids == [
        (other_scheme_key, other_scheme_key),
        (SHELF_KEY, "https://books.example/books/shelf"),
    ]
    expected_quarantine = [
        (3, "no_partition"),
        (4, "no_log"),
        (5, "null_value"),
        (6, "bad_quads"),
    ]
    assert rows(store.quarantine.read(), "seq", "reason") == expected_quarantine
    assert rows(store.cache.summaries.read(), "resource_key", "snapshot_quads") == [
        (other_scheme_key, 2),
        (DESK_KEY, 2),
        (SHELF_KEY, 2),
    ]


def test_no_event_is_written_before_its_snapshot(spark, store):
    with failing_commit("/cached_summaries/"):
        stages.publish(
            records(spark, make_change_record(1)),
            log(spark, make_entry(1)),
            SETTINGS,
            store,
        )
    assert store.topics.events.read().isEmpty()


def test_publish_uses_custom_event_format(spark, store):
    def format_plain_text():
        return F.when(
            F.col("quad_count") > 0, F.concat(F.lit("changed "), "external_id")
        )

    requests_df = records(
        spark, make_change_record(1), make_change_record(2, payload="")
    )
    stages.publish(
        requests_df,
        log(spark, make_entry(1)),
        SETTINGS,
        store,
        event_format=format_plain_text,
    )
    assert rows(store.topics.events.read(), "body") == [
        ("changed https://books.example/books/shelf",)
    ]
    assert rows(store.quarantine.read(), "seq", "reason") == [(2, "empty_event")]


def test_cache_compaction_keeps_only_valid_generations(spark, store):
    store.cache = Cache(spark, store.folder, fold_after=2)
    for key, child in [
        (DESK_KEY, "a"),
        (SHELF_KEY, "b"),
        (SHELF_KEY, "c"),
        (SHELF_KEY, "d"),
    ]:
        log_df = log(spark, make_child_entry(1, key, child))
        stages.refresh_requested(
            records(spark, make_change_record(1, key)), log_df, SETTINGS, store
        )
    assert get_cached_children(store) == [(DESK_KEY, "<a>"), (SHELF_KEY, "<d>")]
    assert store.cache.generations.read().filter("o = '<b>'").isEmpty()


def test_rerun_is_idempotent_after_failure_at_any_commit(spark, store, properties_file):
    burst = [make_change_record(1, child="a"), make_change_record(2, child="b", ts=1)]
    input_df = records(
        spark,
        *burst,
        make_change_record(3, DESK_KEY),
        make_change_record(4, payload=None),
    )
    history_df = log(spark, make_child_entry(1, SHELF_KEY, "old"))
    for table in (
        "/log/",
        "/ledger",
        "/log/",
        "/cache.aggregate/",
        "/topics/cache/",
        "/cached_quads/",
        "/event/",
    ):
        with failing_commit(table, after=True):
            stages.process_backlog(input_df, properties_file, store, history_df)
    stages.process_backlog(input_df, properties_file, store, history_df)

    assert store.log.read().count() == 4
    assert get_cached_children(store) == [
        (DESK_KEY, "<c>"),
        (SHELF_KEY, "<a>"),
        (SHELF_KEY, "<b>"),
        (SHELF_KEY, "<old>"),
    ]
    assert rows(
        store.topics.events.read(), "seq", "record_count", "snapshot_quads"
    ) == [(1, 2, 4), (3, 1, 2)]
    assert rows(balance.reconcile_stage_counts(input_df, SETTINGS, store)) == [
        ("books", 4, 1, 0, 1, 0, 2, 0, 0)
    ]


def test_incremental_run_processes_only_new_records(spark, store, properties_file):
    initial_records = [
        make_change_record(1, child="a"),
        make_change_record(2, DESK_KEY),
    ]
    stages.process_backlog(records(spark, *initial_records), properties_file, store)
    desk_summary_before = rows(
        store.cache.summaries.read(), "resource_key", "generation"
    )[0]
    extended_df = records(
        spark,
        *initial_records,
        make_change_record(3, child="b", ts=1),
        make_change_record(4, child="c", ts=9),
    )
    stages.process_backlog(extended_df, properties_file, store)

    assert rows(store.log.read(), "seq") == [(1,), (2,), (3,), (4,)]
    assert rows(store.topics.events.read(), "seq", "snapshot_quads") == [
        (1, 2),
        (2, 2),
        (3, 4),
        (4, 4),
    ]
    assert (
        rows(store.cache.summaries.read(), "resource_key", "generation")[0]
        == desk_summary_before
    )
    assert rows(
        balance.reconcile_stage_counts(extended_df, SETTINGS, store), "lost", "doubled"
    ) == [(0, 0)]


def test_interrupted_batch_must_finish_before_new_records_are_processed(spark, store):
    with failing_commit("/log/", after=True):
        stages.apply_changes(records(spark, make_change_record(1)), SETTINGS, store)
    with pytest.raises(UnfinishedBatchError):
        stages.apply_changes(records(spark, make_change_record(2)), SETTINGS, store)
    stages.apply_changes(
        records(spark, make_change_record(1), make_change_record(2)), SETTINGS, store
    )
    assert (
        rows(store.log.read(), "seq")
        == rows(store.topics.aggregate.read(), "seq")
        == [(1,), (2,)]
    )


def test_snapshot_is_reused_when_resource_has_no_new_entries(spark, store):
    def refresh(batch_label: str) -> list[tuple]:
        summaries_df = stages.refresh_requested(
            records(spark, make_change_record(1), make_change_record(2, DESK_KEY)),
            store.log,
            SETTINGS,
            store,
            batch_label,
        )
        written_df = store.cache.generations.scan(
            commits=[store.cache.generations.latest()]
        )
        return [
            rows(summaries_df, "resource_key", "snapshot_quads"),
            sorted(set(rows(written_df, "resource_key"))),
        ]

    store.log.seed(
        log(
            spark,
            make_child_entry(1, SHELF_KEY, "a"),
            make_child_entry(2, DESK_KEY, "a"),
        )
    )
    assert refresh("first") == [
        [(DESK_KEY, 2), (SHELF_KEY, 2)],
        [(DESK_KEY,), (SHELF_KEY,)],
    ]
    store.log.add(log(spark, make_child_entry(3, DESK_KEY, "b")))
    assert refresh("second") == [[(DESK_KEY, 3), (SHELF_KEY, 2)], [(DESK_KEY,)]]
    assert refresh("third") == [[(DESK_KEY, 3), (SHELF_KEY, 2)], []]
    assert get_cached_children(store) == [
        (DESK_KEY, "<a>"),
        (DESK_KEY, "<b>"),
        (SHELF_KEY, "<a>"),
    ]
    store.log.replace(store.log.read().filter("seq <> 2"))
    assert refresh("fourth") == [
        [(DESK_KEY, 2), (SHELF_KEY, 2)],
        [(DESK_KEY,), (SHELF_KEY,)],
    ]


def test_reconciliation_detects_offsetting_loss_and_duplicate(
    spark, store, properties_file
):
    input_records = [
        make_change_record(1),
        make_change_record(2, ts=1),
        make_change_record(3, ts=60),
        make_change_record(4, ts=120),
    ]
    stages.process_backlog(records(spark, *input_records), properties_file, store)
    events_df = store.topics.events.read()
    store.topics.events.replace(
        events_df.filter("seq <> 3").union(events_df.filter("seq = 4"))
    )
    reconciliation_df = balance.reconcile_stage_counts(
        records(spark, *input_records), SETTINGS, store
    )
    assert rows(
        reconciliation_df, "received", "merged", "announced", "lost", "doubled"
    ) == [(4, 1, 3, 1, 1)]
    with_unprocessed_df = records(spark, *input_records, make_change_record(5, ts=121))
    assert rows(
        balance.reconcile_stage_counts(with_unprocessed_df, SETTINGS, store),
        "lost",
        "doubled",
    ) == [(2, 1)]
