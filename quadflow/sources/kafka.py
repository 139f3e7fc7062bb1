"""Kafka-backed topics with string keys and values. Requires the `spark-sql-kafka` connector.

Streaming reads assign each record its processing time, which becomes its commit time. Kafka writes are at-least-once:
a retried micro-batch may publish duplicates, but each record is still written to the tables exactly once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadflow.functions.times import from_instant
from quadflow.settings import BROKERS_SETTING, Settings, SettingsError
from quadflow.sources.topics import Feed, Topics
from quadflow.vocabulary import AGGREGATE_TOPIC, CACHE_TOPIC, CHANGE_TOPICS, EVENT_TOPIC


class KafkaBroker:
    """Reads and writes messages using the Kafka connector's row schema."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str | None,
        max_batch_records: int = 10_000_000,
    ):
        if not servers:
            raise SettingsError(f"{BROKERS_SETTING} is not set")
        self.spark = spark
        self.servers = servers
        self.max_batch_records = max_batch_records

    def source_options(self, topic_names: Sequence[str]) -> dict[str, str]:
        """Return connector options for reading the topics from the earliest offsets."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topic_names),
            "startingOffsets": "earliest",
            # All records for a hot key land in one Kafka partition. This splits it across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    def sink_options(self, topic_names: Sequence[str]) -> dict[str, str]:
        """Return connector options for writing to the topics. Writes wait for acks from all in-sync replicas."""
        topic_option = {"topic": topic_names[0]} if len(topic_names) == 1 else {}
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
        } | topic_option

    def read(self, topic_names: Sequence[str]) -> DataFrame:
        """Read the messages currently in the topics as a batch."""
        return (
            self.spark.read.format("kafka")
            .options(**self.source_options(topic_names))
            .load()
        )

    def stream(self, topic_names: Sequence[str]) -> DataFrame:
        """Read the topics as a stream, splitting any backlog into bounded micro-batches."""
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(topic_names)
        )
        return reader.option("maxOffsetsPerTrigger", self.max_batch_records).load()

    def ticks(self) -> DataFrame:
        """Return a rate stream that emits one row per second, regardless of topic activity."""
        return (
            self.spark.readStream.format("rate")
            .option("rowsPerSecond", 1)
            .option("numPartitions", 1)
            .load()
        )

    def send(self, messages: DataFrame, topic_names: Sequence[str]) -> None:
        """Publish `key`/`value` rows. With multiple topics, rows are routed by the `topic` column."""
        messages.write.format("kafka").options(**self.sink_options(topic_names)).save()


class BrokerTopic:
    """A `Topic` backed by one or more Kafka topics.

    `topic_names` maps logical topic names to Kafka topic names. `value` is the column to send as the message value.
    If `ticking` is set, the stream includes heartbeats so that the last window still closes when the topic goes idle.
    """

    def __init__(
        self,
        broker: KafkaBroker,
        topic_names: Mapping[str, str],
        value: str = "payload",
        ticking: bool = False,
    ):
        self.broker = broker
        self.own_names = list(topic_names)
        self.names = list(topic_names.values())
        self.value = value
        self.ticking = ticking

    def add(self, rows: DataFrame, batch_label: str | None = None) -> None:
        """Publish records keyed by resource. With multiple topics, records are routed by the `topic` column."""
        topic_cols = (
            [_map_topic_names(self.own_names, self.names)]
            if len(self.names) > 1
            else []
        )
        messages = rows.select(
            F.col("resource_key").alias("key"),
            F.col(self.value).alias("value"),
            *topic_cols,
        )
        self.broker.send(messages, self.names)

    def read(self) -> DataFrame:
        """Read all records, using the Kafka timestamp so that repeated reads are deterministic."""
        return self._records(self.broker.read(self.names), F.col("timestamp"))

    def stream(self) -> DataFrame:
        """Stream the records, using the micro-batch timestamp, which is stable across retries."""
        records = self._records(self.broker.stream(self.names), F.current_timestamp())
        if not self.ticking:
            return records
        heartbeats = self.broker.ticks().select(
            from_instant(F.current_timestamp()).alias("arrived_at")
        )
        return records.unionByName(heartbeats, allowMissingColumns=True)

    def feed(self) -> Feed:
        """Wrap `stream` in a `Feed`. The connector already limits the micro-batch size."""
        return Feed(self.stream(), lambda records: records)

    def _records(self, messages: DataFrame, timestamp: Column) -> DataFrame:
        # Order matters only between an add and a delete, which come from different topics. Offsets are not comparable
        # across topics, so `seq` is the Kafka timestamp and is used only for ordering. `origin` identifies the message.
        return messages.select(
            F.unix_micros("timestamp").alias("seq"),
            _map_topic_names(self.names, self.own_names),
            from_instant(timestamp).alias("ts"),
            from_instant(timestamp).alias("arrived_at"),
            F.col("key").cast("string").alias("resource_key"),
            F.col("value").cast("string").alias("payload"),
            F.format_string("%s/%d/%d", "topic", "partition", "offset").alias("origin"),
        )


def build_broker_topics(broker: KafkaBroker, settings: Settings) -> Topics:
    """Build the application's Kafka-backed topics."""

    def resolve_names(*topics: str) -> dict[str, str]:
        return {topic: settings.topic_names.get(topic, topic) for topic in topics}

    return Topics(
        changes=BrokerTopic(broker, resolve_names(*CHANGE_TOPICS)),
        aggregate=BrokerTopic(
            broker, resolve_names(AGGREGATE_TOPIC), ticking=settings.debounces
        ),
        cache=BrokerTopic(broker, resolve_names(CACHE_TOPIC)),
        events=BrokerTopic(broker, resolve_names(EVENT_TOPIC), value="body"),
    )


def _map_topic_names(old_names: Sequence[str], new_names: Sequence[str]) -> Column:
    return F.coalesce(
        *[F.when(F.col("topic") == old, new) for old, new in zip(old_names, new_names)]
    ).alias("topic")
