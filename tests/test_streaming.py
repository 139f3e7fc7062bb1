"""Tests for the streaming jobs: output timing, state eviction and failure recovery."""

import logging
import time

import pytest
from quadflow.functions import times
from quadflow.sources.inputs import read_table
from quadflow.sources.topics import COMMITS_PER_BATCH_SETTING, create_heartbeat
from quadflow.store import Store
from quadflow.streaming import debounce
from quadflow.streaming.replay import SLICE_ROWS_SETTING, replay
from quadflow.streaming.runner import LostRecordsError, catch_up, consume, running
from tests.builders import (
    DESK_KEY,
    SETTINGS,
    SHELF_KEY,
    NO_DEBOUNCE_SETTINGS,
    timestamp_at,
    make_change_record,
    records,
    rows,
)
from tests.sessions import create_session


def publish_changes(topic, queries, *changes: tuple) -> None:
    topic.add(records(topic.spark, *changes))
    catch_up(queries)


def advance_event_time(topic, queries, seconds: float) -> None:
    topic.add(
        create_heartbeat(topic.spark, times.timestamp_literal(timestamp_at(seconds)))
    )
    catch_up(queries)


def count_state_rows(query) -> int:
    return (
        [progress for progress in query.recentProgress if progress.stateOperators][-1]
        .stateOperators[0]
        .numRowsTotal
    )


def test_replay_slices_are_evenly_sized_despite_outlier_timestamp(spark, tmp_path):
    store = Store(create_session(spark, {SLICE_ROWS_SETTING: "100"}), str(tmp_path))
    archive_df = records(
        store.spark,
        make_change_record(0, ts=-50 * 365 * times.SECONDS_PER_DAY),
        *[make_change_record(seq, ts=seq) for seq in range(1, 399)],
    )
    replay(archive_df, store, store.topics.changes)
    assert [
        batch_df.count() for _, batch_df in store.topics.changes.batches()
    ] == pytest.approx([100] * 4, abs=3)


def test_micro_batches_contain_whole_commits_up_to_the_limit(spark, tmp_path):
    store = Store(
        create_session(spark, {COMMITS_PER_BATCH_SETTING: "2"}), str(tmp_path)
    )
    batches = []
    for first_seq in range(0, 10, 2):
        store.topics.changes.add(
            records(
                store.spark,
                make_change_record(first_seq),
                make_change_record(first_seq + 1),
            ).repartition(2),
            f"b-{first_seq}",
        )
    with running(
        consume(
            store.topics.changes,
            "test",
            store,
            lambda batch_df, _: batches.append(rows(batch_df)),
        )
    ) as queries:
        catch_up(queries)
    assert [[record[0] for record in batch] for batch in batches] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9],
    ]


def test_record_dropped_by_watermark_raises_error(store):
    query = debounce.start_debounce(SETTINGS, store)
    with pytest.raises(LostRecordsError, match="dropped 1 "), running(query) as queries:
        publish_changes(store.topics.aggregate, queries, make_change_record(1, ts=900))
        publish_changes(store.topics.aggregate, queries, make_change_record(2, ts=0))


def test_window_stays_open_across_restart_and_is_emitted_once(store, caplog):
    caplog.set_level(logging.INFO, "quadflow")
    topic = store.topics.aggregate
    with running(debounce.start_debounce(SETTINGS, store)) as queries:
        publish_changes(
            topic,
            queries,
            make_change_record(1, ts=1),
            make_change_record(2, DESK_KEY, ts=100_000, arrival=1),
        )
    with running(debounce.start_debounce(SETTINGS, store)) as queries:
        publish_changes(topic, queries, make_change_record(3, ts=0, arrival=1))
        assert store.topics.cache.read().isEmpty()
        publish_changes(
            topic,
            queries,
            make_change_record(4, ts=3, arrival=4),
            make_change_record(5, ts=3, arrival=5),
        )
        assert rows(
            store.topics.cache.read(), "resource_key", "seq", "record_count"
        ) == [(SHELF_KEY, 3, 2)]
        assert count_state_rows(queries[0]) == 1
        advance_event_time(topic, queries, 50_000)
        advance_event_time(topic, queries, 100_005)
        assert count_state_rows(queries[0]) == 0
    assert store.topics.cache.read().count() == 2
    assert debounce.count_late_records(store) == 2
    assert "2 late records dropped" in caplog.text


def test_late_records_pass_through_when_debounce_is_disabled(store):
    with running(debounce.start_debounce(NO_DEBOUNCE_SETTINGS, store)) as queries:
        publish_changes(
            store.topics.aggregate,
            queries,
            make_change_record(1),
            make_change_record(2, arrival=900),
        )
    assert rows(store.topics.cache.read(), "seq") == [(1,), (2,)]


def test_pane_fires_once_and_its_state_is_evicted(store):
    topic = store.topics.aggregate
    with running(*debounce.start_pane_timer(store, seconds=4)) as queries:
        publish_changes(topic, queries, make_change_record(1, arrival=3))
    with running(*debounce.start_pane_timer(store, seconds=4)) as queries:
        publish_changes(
            topic,
            queries,
            make_change_record(2, arrival=6.999999),
            make_change_record(3, arrival=7),
            make_change_record(4, arrival=60),
        )
        assert rows(store.topics.cache.read(), "closed_at", "record_count") == [
            (timestamp_at(7), 2)
        ]
        publish_changes(topic, queries, make_change_record(5, arrival=3_700))
        assert [count_state_rows(query) for query in queries] == [0, 0]
    assert store.topics.cache.read().count() == 1


def test_burst_continues_when_gap_equals_quiet_period(store):
    with running(debounce.start_quiet_period(store, seconds=4)) as queries:
        publish_changes(
            store.topics.aggregate,
            queries,
            make_change_record(1, ts=0),
            make_change_record(2, DESK_KEY, ts=4),
        )
        publish_changes(
            store.topics.aggregate,
            queries,
            make_change_record(3, ts=4),
            make_change_record(4, ts=8.000001),
            make_change_record(5, None, ts=20),
        )
        assert count_state_rows(queries[0]) == 0
    assert rows(
        debounce.get_bursts_table(store).read(), "last_seq", "record_count"
    ) == [(2, 1), (3, 2), (4, 1)]
