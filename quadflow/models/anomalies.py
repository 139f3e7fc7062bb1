"""Anomaly detection on each resource's daily change activity.

Three metrics are computed per resource and day: distinct quads added, distinct quads deleted, and entries that repeat
an operation on the same quad. Each is compared, on a log scale, with the resource's *earlier* active days. The baseline
is mostly the global prior for a resource with little history, and mostly its own history once that is long.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadflow.operators import state
from quadflow.schemas import QUAD_COLUMNS
from quadflow.sources.scratch import materialize_measured

# Maps each anomaly kind to the daily metric used to detect it.
SIGNALS = {"mass_add": "added", "mass_delete": "deleted", "looping_producer": "repeats"}
# Weight of the global prior, in days of a resource's own history.
PRIOR_DAYS = 3
_MIN_SPREAD = 0.25


def daily_activity(entries: DataFrame) -> DataFrame:
    """Count the distinct quads `added` and `deleted` per resource and day, and the same-day `repeats` of either."""
    group_keys = ["resource_key", "change_day"]
    day = F.col("commit_ts").cast("date").alias("change_day")
    quad_hash = F.xxhash64(*QUAD_COLUMNS).alias("quad")
    return (
        entries.select("resource_key", day, quad_hash, "op", "commit_ts", "seq")
        .distinct()
        .groupBy(*group_keys, "quad", "op")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.count_if(state.is_add()).alias("added"),
            F.count_if(~state.is_add()).alias("deleted"),
            F.sum(F.col("count") - 1).alias("repeats"),
        )
    )


def detect_daily_anomalies(
    entries: DataFrame, threshold: float = 4.0, min_count: int = 20
) -> DataFrame:
    """Return one row per resource, day and `kind` whose `observed` count is far above the `expected` count.

    `score` is the log-scale z-score and must be at least `threshold`. Counts below `min_count` are never reported.
    `history_days` is the number of the resource's earlier active days in the baseline.
    """
    prior_aggs = {
        metric: F.struct(
            F.avg(F.log1p(metric)).alias("mean"),
            F.avg(F.log1p(metric) ** 2).alias("square"),
        )
        for metric in SIGNALS.values()
    }
    daily_counts, priors = materialize_measured(daily_activity(entries), **prior_aggs)
    # Each resource has at most one row per day, so the window size is bounded by the date range.
    history = (
        Window.partitionBy("resource_key")
        .orderBy("change_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_days = F.count("*").over(history)

    def smoothed_mean(value: Column, prior: float | None) -> Column:
        history_sum = F.coalesce(F.sum(value).over(history), F.lit(0.0))
        return (history_sum + PRIOR_DAYS * (prior or 0.0)) / (history_days + PRIOR_DAYS)

    def score_signal(kind: str, metric: str) -> Column:
        log_count = F.log1p(metric)
        mean = smoothed_mean(log_count, priors[metric].mean)
        stddev = F.sqrt(
            F.greatest(
                smoothed_mean(log_count**2, priors[metric].square) - mean**2,
                F.lit(_MIN_SPREAD**2),
            )
        )
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(metric).alias("observed"),
            F.expm1(mean).alias("expected"),
            ((log_count - mean) / stddev).alias("score"),
        )

    signals = F.array(*[score_signal(kind, metric) for kind, metric in SIGNALS.items()])
    return (
        daily_counts.withColumns({"signals": signals, "history_days": history_days})
        .select("resource_key", "change_day", F.inline("signals"), "history_days")
        .filter((F.col("score") >= threshold) & (F.col("observed") >= min_count))
    )
