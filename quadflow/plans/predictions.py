"""Forecasting, classification and anomaly detection on the store's traffic and content."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quadflow.models import anomalies, load, recurrence, resource_types
from quadflow.operators import changes
from quadflow.schemas import ENTRY_COLUMNS
from quadflow.sources.inputs import read_log, read_settings, read_table

TRAINING_CUTOFF = datetime(2024, 3, 18)


def forecast_partition_load(
    spark: SparkSession, tables: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast hourly change record counts per partition for the week starting at `cutoff`, alongside the actuals."""
    return load.forecast(
        read_table(spark, tables, "change_records"),
        read_settings(spark, tables),
        cutoff,
    )


def predict_next_changes(
    spark: SparkSession, tables: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict which resources will change again in the week starting at `cutoff`, to decide whose state to cache."""
    return recurrence.predict(
        read_table(spark, tables, "change_records"),
        read_settings(spark, tables),
        cutoff,
    )


def suggest_resource_types(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest types for untyped resources using a model trained on the properties of typed resources."""
    return resource_types.suggest_types(read_log(spark, tables))


def unusual_change_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Flag days on which a resource's adds, deletes or repeated changes far exceed its baseline."""
    new_entries = changes.to_entries(
        read_table(spark, tables, "change_records"), read_settings(spark, tables)
    )
    return anomalies.detect_daily_anomalies(
        read_log(spark, tables).unionByName(new_entries.select(*ENTRY_COLUMNS))
    )
