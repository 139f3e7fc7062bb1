"""Tests for converting between Kafka connector rows and application records. No broker is contacted."""

from datetime import timezone

import pytest

from quadflow import vocabulary as vocab
from quadflow.jobs import stages
from quadflow.settings import Settings, SettingsError
from quadflow.sources.kafka import KafkaBroker, build_broker_topics
from quadflow.store import Store
from quadflow.streaming import debounce
from quadflow.streaming.runner import running
from tests.builders import (
    PROPERTIES,
    SHELF_KEY,
    timestamp_at,
    make_change_record,
    make_entry,
    frame,
    make_containment_quad,
    log,
    records,
    rows,
)

MESSAGE_SCHEMA = "topic string, key binary, value binary, timestamp timestamp, partition int, offset bigint"
TOPICS = [*vocab.CHANGE_TOPICS, vocab.AGGREGATE_TOPIC, vocab.EVENT_TOPIC]
PREFIXED_TOPIC_SETTINGS = Settings.from_properties(
    PROPERTIES | {f"kafka.topics.{topic}": f"test.{topic}" for topic in TOPICS}
)


class RecordingBroker(KafkaBroker):
    """Fake broker that reads messages from a Parquet directory and records sent messages."""

    def __init__(self, spark, folder):
        super().__init__(spark, "unused:9092")
        self.folder, self.sent = str(folder), []

    def read(self, topic_names):
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.folder)

    def stream(self, topic_names):
        return self.spark.readStream.schema(MESSAGE_SCHEMA).parquet(self.folder)

    def send(self, messages, topic_names):
        self.sent += [(topic_names, message.asDict()) for message in messages.collect()]


@pytest.fixture
def broker(spark, tmp_path) -> RecordingBroker:
    payload = make_containment_quad(SHELF_KEY, "é").encode()
    messages = [
        (
            "test.containment.add",
            SHELF_KEY.encode(),
            payload,
            timestamp_at(1).replace(tzinfo=timezone.utc),
            3,
            2**40,
        ),
        (
            "test.containment.delete",
            SHELF_KEY.encode(),
            payload,
            timestamp_at(2).replace(tzinfo=timezone.utc),
            0,
            7,
        ),
    ]
    frame(spark, MESSAGE_SCHEMA, messages).write.parquet(str(tmp_path / "messages"))
    return RecordingBroker(spark, tmp_path / "messages")


def test_connector_options(spark):
    broker = KafkaBroker(spark, "a:1,b:2")
    source_options = broker.source_options(["x", "y"])
    assert (source_options["kafka.bootstrap.servers"], source_options["subscribe"]) == (
        "a:1,b:2",
        "x,y",
    )
    assert broker.sink_options(["x"])["topic"] == "x"
    assert "topic" not in broker.sink_options(["x", "y"])
    with pytest.raises(SettingsError, match="bootstrapServers"):
        KafkaBroker(spark, None)


def test_backlog_preserves_broker_timestamps_and_order_across_topics(broker):
    actual = rows(build_broker_topics(broker, PREFIXED_TOPIC_SETTINGS).changes.read())
    assert [record[1:] for record in actual] == [
        (
            *make_change_record(0, child="é", ts=1)[1:],
            f"test.containment.add/3/{2**40}",
        ),
        (
            *make_change_record(0, child="é", ts=2, topic=vocab.CONTAINMENT_DELETE)[1:],
            "test.containment.delete/0/7",
        ),
    ]


def test_wall_clock_closes_window_on_idle_topic(spark, broker, tmp_path):
    store = Store(
        spark,
        str(tmp_path / "store"),
        build_broker_topics(broker, PREFIXED_TOPIC_SETTINGS),
    )
    with running(debounce.start_debounce(PREFIXED_TOPIC_SETTINGS, store)) as (query,):
        for _ in range(60):
            if broker.sent or query.awaitTermination(1):
                break
    assert broker.sent == [
        (["cache"], {"key": SHELF_KEY, "value": make_containment_quad(SHELF_KEY, "é")})
    ]


def test_event_uses_internal_key_as_message_key(spark, broker, tmp_path):
    store = Store(
        spark,
        str(tmp_path / "store"),
        build_broker_topics(broker, PREFIXED_TOPIC_SETTINGS),
    )
    stages.publish(
        records(spark, make_change_record(1)),
        log(spark, make_entry(1)),
        PREFIXED_TOPIC_SETTINGS,
        store,
    )
    ((topic_names, message),) = broker.sent
    assert (topic_names, message["key"]) == (["test.event"], SHELF_KEY)
    assert "https://books.example/books/shelf" in message["value"]


def test_change_records_are_routed_by_topic(spark, broker):
    build_broker_topics(broker, PREFIXED_TOPIC_SETTINGS).changes.add(
        records(spark, make_change_record(1, topic=vocab.MEMBERSHIP_ADD))
    )
    assert broker.sent[0][1]["topic"] == "test.membership.add"
