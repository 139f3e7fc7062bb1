"""Audit the archive of sent notifications against the log and the settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadflow.functions import keys, strict_json, terms, times
from quadflow.operators import history, state, temporal
from quadflow.operators.changes import NO_PARTITION, filter_routable
from quadflow.operators.skew import HotGroups
from quadflow.settings import Settings
from quadflow.sources.scratch import materialize
from quadflow.vocabulary import names


def compute_notification_lag(
    entries: DataFrame, sent: DataFrame, settings: Settings, max_lag_seconds: int = 60
) -> DataFrame:
    """Match each routable commit to the first notification at or after it. Status is `prompt`, `delayed` or `never`."""
    commits = (
        filter_routable(entries, settings)
        .select("resource_key", "commit_ts")
        .distinct()
    )
    notifications = filter_routable(sent, settings).select(
        "resource_key", F.col("sent_at").alias("notified_at")
    )
    matched = temporal.with_next_timestamp(
        commits,
        "commit_ts",
        notifications,
        "notified_at",
        _find_hot_resources(entries, sent),
        inclusive=True,
    )

    lag_micros = F.col("lag_micros")
    status = (
        F.when(lag_micros.isNull(), "never")
        .when(lag_micros <= max_lag_seconds * times.MICROS_PER_SECOND, "prompt")
        .otherwise("delayed")
    )
    with_lag = matched.withColumn(
        "lag_micros", times.micros_between(F.col("commit_ts"), F.col("notified_at"))
    )
    return with_lag.withColumn("status", status)


def resolve_deliveries(sent: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each notification to its resource's `inbox` and version as of the time it was sent.

    If the resource had several inboxes, the greatest is used. Notifications with no inbox are dropped.
    """
    hot_groups = _find_hot_resources(entries, sent)
    events = (
        sent.filter(F.col("resource_key").isNotNull())
        .select("seq", "resource_key", "sent_at")
        .distinct()
    )

    inbox_entries = entries.filter(
        state.is_own_property(names().inbox, names().user_graph)
        & terms.is_iri(F.col("o"))
    )
    inbox_intervals = history.compute_validity_intervals(inbox_entries).select(
        "resource_key",
        terms.strip_brackets(F.col("o")).alias("value"),
        "valid_from",
        "valid_to",
    )
    version_times = entries.filter(~state.in_member_graphs()).select(
        "resource_key", F.col("commit_ts").alias("since")
    )
    deliveries = temporal.join_as_of(
        events,
        "sent_at",
        hot_groups,
        inbox=temporal.build_max_value_series(inbox_intervals, hot_groups),
        version_ts=version_times.distinct().withColumn("value", F.col("since")),
    )
    return deliveries.filter(F.col("inbox").isNotNull())


def audit_notifications(sent: DataFrame, settings: Settings) -> DataFrame:
    """Set each notification's `status`: `bad_body`, `repeat` (duplicate id), `no_partition`, `wrong_target` or `ok`."""
    body, parsed = F.col("body"), F.col("parsed")
    event_id, target = (
        strict_json.as_string(strict_json.member(parsed, name))
        for name in ("id", "object")
    )
    is_valid_body = (
        F.col("is_object") & F.col("event_id").isNotNull() & F.col("target").isNotNull()
    )
    events = materialize(
        sent.distinct()
        .withColumn("parsed", strict_json.parse_object(body, ["id", "object"]))
        .withColumns(
            {
                "is_object": strict_json.is_object(parsed),
                "event_id": event_id,
                "target": target,
            }
        )
        .select(
            "seq",
            "sent_at",
            F.when(is_valid_body, F.col("event_id")).alias("event_id"),
            F.when(is_valid_body, F.col("target")).alias("target"),
            keys.external_id(F.col("resource_key"), settings).alias("expected"),
        )
    )
    # Join each id's first occurrence back on `seq`, so a heavily duplicated id cannot skew the join.
    first_events = events.groupBy("event_id").agg(
        F.min(F.struct("sent_at", "seq")).alias("first")
    )
    status = (
        F.when(F.col("event_id").isNull(), "bad_body")
        .when(F.col("is_first").isNull(), "repeat")
        .when(F.col("expected").isNull(), NO_PARTITION)
        .when(F.col("target") != F.col("expected"), "wrong_target")
        .otherwise("ok")
    )
    return events.join(
        first_events.select("first.seq", F.lit(True).alias("is_first")), "seq", "left"
    ).select("seq", "event_id", "target", "expected", status.alias("status"))


def _find_hot_resources(entries: DataFrame, sent: DataFrame) -> HotGroups:
    return HotGroups.find(
        entries.select("resource_key").union(sent.select("resource_key").dropna()),
        "resource_key",
    )
