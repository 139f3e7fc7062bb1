"""Validate a table of properties files in bulk, using the rules that `Settings` applies to one file at startup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow import settings

OK = "ok"


def extract_partition_settings(properties: DataFrame) -> DataFrame:
    """Return one row per profile and configured partition, with `data_root` and `base_url`; either may be null."""
    data_partition = _extract_partition_name(settings.DATA_SUFFIX)
    url_partition = _extract_partition_name(settings.BASE_URL_SUFFIX)
    return (
        properties.groupBy(
            "profile", F.coalesce(data_partition, url_partition).alias("partition_name")
        )
        .agg(
            F.max(F.when(data_partition.isNotNull(), F.col("setting_value"))).alias(
                "data_root"
            ),
            F.max(F.when(url_partition.isNotNull(), F.col("setting_value"))).alias(
                "base_url"
            ),
        )
        .filter(F.col("partition_name").isNotNull())
    )


def validate_profiles(properties: DataFrame) -> DataFrame:
    """Return each profile's `status`, debounce interval, complete `partitions` and incomplete ones (`one_sided`)."""
    name = F.col("setting_name")
    value = F.col("setting_value")
    configured_interval = F.max(F.when(name == settings.INTERVAL_SETTING, value))
    profile_settings = properties.groupBy("profile").agg(
        F.coalesce(configured_interval, F.lit(str(settings.DEFAULT_INTERVAL))).alias(
            "text"
        ),
        F.bool_or(name.isin(*settings.UNNAMED_PARTITION_SETTINGS)).alias("nameless"),
    )
    is_complete = F.col("data_root").isNotNull() & F.col("base_url").isNotNull()
    interval = F.when(
        F.col("text").rlike(rf"\A{settings.INTEGER_PATTERN}\z"),
        F.col("text").try_cast("long"),
    )
    profiles = (
        profile_settings.join(extract_partition_settings(properties), "profile", "left")
        .groupBy("profile", "nameless", interval.alias("aggregate_seconds"))
        .agg(
            F.sort_array(
                F.collect_list(F.when(is_complete, F.col("partition_name")))
            ).alias("partitions"),
            F.sort_array(
                F.collect_list(F.when(~is_complete, F.col("partition_name")))
            ).alias("one_sided"),
        )
    )
    status = (
        F.when(F.col("aggregate_seconds").isNull(), "bad_interval")
        .when(F.col("nameless"), "bad_name")
        .when(F.array_size("one_sided") > 0, "misaligned")
        .otherwise(OK)
    )
    return profiles.select(
        "profile",
        status.alias("status"),
        "aggregate_seconds",
        "partitions",
        "one_sided",
    )


def _extract_partition_name(suffix: str) -> Column:
    """Extract the partition name from a partition setting that ends in `suffix`; null for other settings."""
    name = F.col("setting_name")
    prefix = settings.PARTITION_PREFIX
    matches = (
        name.startswith(prefix)
        & name.endswith(suffix)
        & ~name.isin(*settings.UNNAMED_PARTITION_SETTINGS)
    )
    return F.when(
        matches,
        F.substr(name, F.lit(len(prefix) + 1), F.length(name) - len(prefix + suffix)),
    )
