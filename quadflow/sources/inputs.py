"""Readers for the input folder, which holds one Parquet table `<name>.parquet` per entry in `schemas.INPUT_TABLES`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadflow.schemas import INPUT_TABLES
from quadflow.settings import Settings, SettingsError
from quadflow.sources.properties import write_properties
from quadflow.sources.scratch import new_scratch_folder
from quadflow.vocabulary import CHANGE_TOPICS

LIVE_PROFILE = "live"
MAX_PROPERTIES = 10_000


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_table_from_path(spark, f"{tables}/{name}.parquet", name)


def read_table_from_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet path with the schema of input table `name`, filtering change records to the four change topics."""
    df = spark.read.schema(INPUT_TABLES[name]).parquet(path)
    return (
        df.filter(F.col("topic").isin(*CHANGE_TOPICS))
        if name == "change_records"
        else df
    )


def read_log(spark: SparkSession, tables: str) -> DataFrame:
    """Read the stored change log entries."""
    return read_table(spark, tables, "change_log")


def read_profile(
    spark: SparkSession, tables: str, profile: str = LIVE_PROFILE
) -> dict[str, str]:
    """Read a profile's properties from `app_settings`."""
    rows = (
        read_table(spark, tables, "app_settings")
        .filter(F.col("profile") == profile)
        .take(MAX_PROPERTIES + 1)
    )
    if len(rows) > MAX_PROPERTIES:
        raise SettingsError(
            f"profile {profile} has more than {MAX_PROPERTIES} properties"
        )
    if not rows:
        raise SettingsError(f"there is no profile {profile}")
    return {row.setting_name: row.setting_value for row in rows}


def read_settings(
    spark: SparkSession, tables: str, profile: str = LIVE_PROFILE
) -> Settings:
    """Read a profile from `app_settings` and parse it into `Settings`."""
    return Settings.from_properties(read_profile(spark, tables, profile))


def write_profile_file(
    spark: SparkSession,
    tables: str,
    profile: str = LIVE_PROFILE,
    overrides: Mapping[str, str] | None = None,
) -> str:
    """Write a profile to a properties file, the application's config format, and return the path."""
    path = f"{new_scratch_folder(spark)}/settings.properties"
    write_properties(
        spark, path, {**read_profile(spark, tables, profile), **(overrides or {})}
    )
    return path
