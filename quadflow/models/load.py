"""Forecasting of hourly change record counts per partition.

Traffic is modelled as a product: the weekday's mean record count, the hour-of-day share and the partition's share.
Weekly and daily seasonality are pooled across partitions, because a single partition's hourly counts are mostly noise
from bursts. Recent days are weighted more heavily, using exponential decay.
"""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.functions import keys, times
from quadflow.operators.changes import filter_routable
from quadflow.settings import Settings
from quadflow.sources.scratch import materialize

WEEK_HOURS = 168
HALF_LIFE_DAYS = 28
_WORKDAYS, _WEEKEND = slice(0, 5), slice(5, 7)


@dataclass(frozen=True)
class LoadModel:
    """Expected record counts per weekday (Monday first), with their shares by hour of day and by partition."""

    day_records: list[float]
    hour_shares: list[float]
    partition_shares: dict[str, float]

    def predict(self, partition_share: Column, hour_start: Column) -> Column:
        """Return the expected record count in the given hour for a partition with the given share."""
        daily_total = F.get(F.lit(self.day_records), F.weekday(hour_start.cast("date")))
        return (
            daily_total
            * F.get(F.lit(self.hour_shares), F.hour(hour_start))
            * partition_share
        )


def hourly_counts(records: DataFrame, settings: Settings) -> DataFrame:
    """Count routable records per partition and arrival hour, as `actual`."""
    return (
        filter_routable(records, settings)
        .groupBy(
            keys.partition_of(F.col("resource_key")).alias("partition_name"),
            times.window_start(F.col("arrived_at"), times.SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
        )
        .agg(F.count("*").alias("actual"))
    )


def fit(hourly: DataFrame, cutoff: datetime) -> LoadModel:
    """Fit on the `hourly_counts` before `cutoff`. Collects one row for each weekday, hour and configured partition."""
    day = F.col("hour_start").cast("date")
    # Clamp the weight so it does not decay to zero when the history ended long before the cutoff.
    weight = F.greatest(
        F.pow(0.5, F.datediff(F.lit(cutoff.date()), day) / HALF_LIFE_DAYS), F.lit(1e-9)
    )
    history = hourly.filter(
        F.col("hour_start") < times.timestamp_literal(cutoff)
    ).withColumns({"day": day, "hour": F.hour("hour_start"), "weight": weight})
    marginals = (
        history.groupingSets(
            [["day"], ["hour"], ["partition_name"]], "day", "hour", "partition_name"
        )
        .agg(
            F.sum(F.col("actual") * F.col("weight")).alias("records"),
            F.max("weight").alias("weight"),
        )
        .groupBy(F.weekday("day").alias("weekday"), "hour", "partition_name")
        .agg(F.sum("records").alias("records"), F.sum("weight").alias("weight"))
        .collect()
    )

    by_weekday = np.zeros(7)
    weekday_weights = np.zeros(7)
    by_hour = np.zeros(24)
    by_partition = {}
    for row in marginals:
        if row.weekday is not None:
            by_weekday[row.weekday], weekday_weights[row.weekday] = (
                row.records,
                row.weight,
            )
        elif row.hour is not None:
            by_hour[row.hour] = row.records
        else:
            by_partition[row.partition_name] = row.records
    total = by_hour.sum() or 1.0
    smoothed_hours = (np.roll(by_hour, 1) + by_hour + np.roll(by_hour, -1)) / 3
    return LoadModel(
        day_records=_smoothed_weekday_means(by_weekday, weekday_weights).tolist(),
        hour_shares=(smoothed_hours / total).tolist(),
        partition_shares={
            name: float(records / total)
            for name, records in sorted(by_partition.items())
        },
    )


def forecast(
    records: DataFrame, settings: Settings, cutoff: datetime, hours: int = WEEK_HOURS
) -> DataFrame:
    """Return hourly `predicted` and `actual` counts from `cutoff` onward, for each partition with earlier records.

    `cutoff` must fall on an hour boundary.
    """
    hourly = materialize(hourly_counts(records, settings))
    model = fit(hourly, cutoff)
    shares = F.map_from_arrays(
        F.lit(list(model.partition_shares)).cast("array<string>"),
        F.lit(list(model.partition_shares.values())).cast("array<double>"),
    )
    forecast_grid = records.sparkSession.range(hours, numPartitions=1).select(
        F.explode(shares).alias("partition_name", "share"),
        (
            times.timestamp_literal(cutoff)
            + F.col("id") * times.seconds_interval(times.SECONDS_PER_HOUR)
        ).alias("hour_start"),
    )
    return forecast_grid.join(hourly, ["partition_name", "hour_start"], "left").select(
        "partition_name",
        "hour_start",
        model.predict(F.col("share"), F.col("hour_start")).alias("predicted"),
        F.coalesce("actual", F.lit(0)).alias("actual"),
    )


def _smoothed_weekday_means(
    records: np.ndarray, weekday_weights: np.ndarray
) -> np.ndarray:
    """Return each weekday's mean, shrunk towards the workday or weekend mean with a prior weight of two days."""
    prior = np.full(7, records.sum() / (weekday_weights.sum() or 1.0))
    for day_group in (_WORKDAYS, _WEEKEND):
        if weekday_weights[day_group].any():
            prior[day_group] = (
                records[day_group].sum() / weekday_weights[day_group].sum()
            )
    return (records + 2 * prior) / (weekday_weights + 2)
