"""Prediction of which resources will change again soon.

Training features are computed as of one horizon before the cutoff, and the label is whether the resource changed during
that horizon. Prediction uses the same features as of the cutoff, which prevents leakage from later data. Features are
normalized to rates because the training and prediction histories differ in length.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.functions import times
from quadflow.operators.changes import filter_routable
from quadflow.settings import Settings
from quadflow.sources.scratch import materialize_measured

HORIZON_DAYS = 7
_REGULARIZATION = 0.01


def predict(
    records: DataFrame,
    settings: Settings,
    cutoff: datetime,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict the `probability` of a change within `horizon` days for each routable resource seen before `cutoff`.

    `changed` holds the actual outcome, so the result also serves as a backtest.
    """
    day = F.col("day")
    is_training = F.col("then.active_days") > 0
    histories, stats = materialize_measured(
        _daily_activity(filter_routable(records, settings), cutoff)
        .groupBy("resource_key")
        .agg(
            _aggregate_history(-horizon).alias("then"),
            F.bool_or((day >= -horizon) & (day < 0)).cast("double").alias("label"),
            _aggregate_history(0).alias("now"),
            F.bool_or((day >= 0) & (day < horizon)).alias("changed"),
        )
        .filter(F.col("now.active_days") > 0),
        examples=F.count_if(is_training),
        positives=F.count_if(is_training & (F.col("label") > 0)),
        days=F.max("now.age"),
    )

    if 0 < stats.positives < stats.examples:
        features = array_to_vector(
            F.array(*_build_features(F.col("then"), stats.days - horizon))
        )
        examples = histories.filter(is_training).select(
            "label", features.alias("features")
        )
        model = GeneralizedLinearRegression(
            family="binomial", regParam=_REGULARIZATION, tol=1e-3
        ).fit(examples)
        terms = zip(
            model.coefficients.tolist(), _build_features(F.col("now"), stats.days)
        )
        probability = 1 / (
            1
            + F.exp(
                -sum(weight * feature for weight, feature in terms) - model.intercept
            )
        )
    else:
        probability = F.lit((stats.positives + 1) / (stats.examples + 2))
    return histories.select(
        "resource_key",
        F.col("now.records").alias("past_records"),
        "changed",
        probability.alias("probability"),
    )


def _daily_activity(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Count `records` and `active_hours` per resource and `day`. Day 0 is the 24 hours starting at the cutoff."""
    elapsed = times.micros_between(times.timestamp_literal(cutoff), F.col("arrived_at"))
    hours = records.select(
        "resource_key",
        F.floor(elapsed / (times.SECONDS_PER_HOUR * times.MICROS_PER_SECOND)).alias(
            "hour"
        ),
    )
    return hours.groupBy("resource_key", F.floor(F.col("hour") / 24).alias("day")).agg(
        F.count("*").alias("records"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1, int(pmod(hour, 24)))"))).alias(
            "active_hours"
        ),
    )


def _aggregate_history(cutoff_day: int) -> Column:
    """Aggregate a resource's daily activity before `cutoff_day`."""

    def before_cutoff(column: str) -> Column:
        return F.when(F.col("day") < cutoff_day, F.col(column))

    return F.struct(
        F.sum(before_cutoff("records")).alias("records"),
        F.sum(before_cutoff("active_hours")).alias("active_hours"),
        F.count(before_cutoff("day")).alias("active_days"),
        (cutoff_day - F.min(before_cutoff("day"))).alias("age"),
        (cutoff_day - F.max(before_cutoff("day"))).alias("idle_days"),
    )


def _build_features(history: Column, days: int) -> list[Column]:
    """Build the feature columns. Traffic is bursty, so active hours and days are more informative than record counts."""
    rates = [
        F.log1p(history[name] * HORIZON_DAYS / days)
        for name in ("records", "active_hours", "active_days")
    ]
    return [*rates, history["idle_days"] / days, history["age"] / days]
