"""Audits of the archived notifications sent by previous runs."""

from pyspark.sql import DataFrame, SparkSession

from quadflow.operators import notifications
from quadflow.sources.inputs import read_log, read_settings, read_table


def notification_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Match each commit to the first notification after it, to detect late or missing notifications."""
    sent_events = read_table(spark, tables, "sent_events")
    return notifications.compute_notification_lag(
        read_log(spark, tables), sent_events, read_settings(spark, tables)
    )


def inbox_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each notification to its resource's inbox as of the time it was sent."""
    return notifications.resolve_deliveries(
        read_table(spark, tables, "sent_events"), read_log(spark, tables)
    )


def audit_sent_events(spark: SparkSession, tables: str) -> DataFrame:
    """Check notifications for malformed bodies, duplicates and incorrect public URLs."""
    return notifications.audit_notifications(
        read_table(spark, tables, "sent_events"), read_settings(spark, tables)
    )
