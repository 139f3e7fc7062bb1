"""Helpers for creating Spark sessions with isolated configuration."""

from pyspark.sql import SparkSession

from quadflow.operators.lookup import BROADCAST_BYTES_SETTING
from quadflow.operators.skew import HOT_ROWS_SETTING
from quadflow.streaming.replay import SLICE_ROWS_SETTING

# Force large-scale code paths on small inputs: no broadcasts, repeated keys count as hot keys, small micro-batches.
LARGE_SCALE_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    HOT_ROWS_SETTING: "3",
    SLICE_ROWS_SETTING: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
