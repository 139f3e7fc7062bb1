"""Reports on the records that pass through the topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quadflow.operators import changes, debounce, traffic
from quadflow.operators.debounce import DEFAULT_WINDOW_SECONDS
from quadflow.sources.inputs import read_settings, read_table


def locate_resources(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve every key on the change topics to its partition, storage directory and public identifier."""
    return traffic.resolve_locations(
        read_table(spark, tables, "change_records"), read_settings(spark, tables)
    )


def extract_quads(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the well-formed payloads on the change topics into a table of quads."""
    return changes.numbered_quads(read_table(spark, tables, "change_records"))


def discarded_quads(spark: SparkSession, tables: str) -> DataFrame:
    """Count the quads that are not logged because producers sent them to another graph's topic."""
    return traffic.discarded_quads(
        read_table(spark, tables, "change_records"), read_settings(spark, tables)
    )


def order_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find quads whose final state depends on whether changes are applied in event-time order or arrival order."""
    return traffic.order_conflicts(
        read_table(spark, tables, "change_records"), read_settings(spark, tables)
    )


def coalesce_changes(
    spark: SparkSession, tables: str, seconds: int = DEFAULT_WINDOW_SECONDS
) -> DataFrame:
    """Merge each resource's changes in a window into one net change, so that a notification can describe them all."""
    records = read_table(spark, tables, "change_records")
    return traffic.net_changes(records, read_settings(spark, tables), seconds)


def hot_resources(
    spark: SparkSession,
    tables: str,
    seconds: int = DEFAULT_WINDOW_SECONDS,
    places: int = 10,
) -> DataFrame:
    """Return the top `places` resources by change record count, per partition and day."""
    records = read_table(spark, tables, "change_records")
    return traffic.rank_busiest_resources(
        records, read_settings(spark, tables), seconds, places
    )


def debounce_savings(
    spark: SparkSession, tables: str, intervals: Sequence[int] = (0, 1, 4, 10, 60)
) -> DataFrame:
    """Compare debounce intervals by rebuilds avoided and latency added."""
    records = changes.filter_routable(
        read_table(spark, tables, "aggregate_records"), read_settings(spark, tables)
    )
    return debounce.compute_debounce_savings(records, intervals)


def late_records(spark: SparkSession, tables: str) -> DataFrame:
    """List the late records dropped by the debounce stage, each with the refresh that covered it, if any."""
    seconds = read_settings(spark, tables).aggregate_seconds
    return debounce.find_late_records(
        read_table(spark, tables, "aggregate_records"), seconds
    )


def approx_active_resources(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate how many resources change in each partition, per day and over the trailing week."""
    return traffic.estimate_active_resources(
        read_table(spark, tables, "change_records"), read_settings(spark, tables)
    )


def approx_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate arrival delay quantiles per topic and day."""
    return traffic.estimate_delay_quantiles(read_table(spark, tables, "change_records"))
