"""The three pipeline stages: apply changes, debounce refresh requests, and rebuild resources and publish events.

    change topics --apply--> aggregate topic --debounce--> cache topic --publish--> event topic
                     |                                                      |
                     +-> log                                                +-> cache

The same functions process both backlogs and micro-batches. Each stage persists its data before forwarding records
downstream, and every write is idempotent, so a failed stage can simply be retried. `batch` is the micro-batch label,
or None for a backlog.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadflow.functions import keys
from quadflow.operators import changes, debounce, events, state
from quadflow.operators.lookup import Lookup
from quadflow.operators.skew import skew_join
from quadflow.settings import Settings, in_own_vocabulary
from quadflow.sources.commits import Commit
from quadflow.sources.properties import load_settings
from quadflow.sources.scratch import materialize, materialized
from quadflow.sources.splits import small_splits
from quadflow.sources.tables import Table
from quadflow.sources.topics import FolderTopic, is_heartbeat, record_position
from quadflow.store import Store

REPLAY = "replay"
APPLY = "apply"
DEBOUNCE = "debounce"
CACHE = "cache"
PUBLISH = "publish"
BEHIND_CLOCK = "behind_clock"
EMPTY_EVENT = "empty_event"


@in_own_vocabulary
def apply_changes(
    records: DataFrame, settings: Settings, store: Store, batch: str | None = None
) -> None:
    """Append the quads of valid records to the log, quarantine invalid records, then forward valid ones unchanged.

    For a backlog, records already in the store's ledger are skipped, regardless of the current state of the log.
    """
    settings.require_valid()

    def apply_batch(df: DataFrame, label: str) -> None:
        with small_splits(store.spark), materialized(
            changes.validate_records(df, settings), store.spark
        ) as validated:
            is_valid = F.col("reason").isNull()
            rejected = changes.get_rejected_records(
                validated.filter(~is_heartbeat()), APPLY
            )
            store.log.add(
                changes.routable_to_entries(validated.filter(is_valid)), label
            )
            store.quarantine.add(rejected, batch)
            store.topics.aggregate.add(
                validated.filter(is_valid | is_heartbeat()), label
            )

    if batch is None:
        apply_idempotently(records, store, "backlog", apply_batch)
    else:
        apply_batch(records, batch)


def apply_idempotently(
    records: DataFrame,
    store: Store,
    job: str,
    apply_fn: Callable[[DataFrame, str], None],
) -> None:
    """Call `apply_fn` on the change records that this job has not yet applied to the store."""
    keyed_records = records.withColumn(
        "record", F.to_json(F.struct(record_position(records), "topic", "resource_key"))
    )
    store.ledger(job, "record", "ts").once(keyed_records, apply_fn)


def debounce_backlog(
    records: DataFrame, settings: Settings, store: Store, batch: str | None = None
) -> None:
    """Write one record per resource and window to the cache topic, without dropping late data.

    Records with a null key are quarantined. If debouncing is disabled, records pass through unchanged.
    """
    settings.require_valid()
    records = records.filter(~is_heartbeat())
    if settings.debounces:
        null_key_records = records.filter(F.col("resource_key").isNull())
        store.quarantine.add(
            null_key_records.withColumns(
                {"stage": F.lit(DEBOUNCE), "reason": F.lit(debounce.NO_KEY)}
            ),
            batch,
        )
    store.topics.cache.add(
        debounce.debounce(records, settings.aggregate_seconds), batch
    )


def rebuild_snapshots(
    resources: DataFrame, log: DataFrame | Table, store: Store, batch: str
) -> None:
    """Refresh the snapshot and summary of each `resource_key`, and store the summaries under `batch`.

    `log` is either the store's own log or entries from an external log. For the store's own log, only pages containing
    these resources are read, and resources with no new entries since they were cached keep their snapshots.
    """
    if store.cache.summaries.has(batch):
        return
    lookup = Lookup.of(
        resources.select("resource_key").distinct(), "resource_key", store.spark
    )
    commits = log.live_commits() if log is store.log else []
    fresh_summaries = store.cache.summaries.scan(commits=[])
    if commits and store.cache.summaries.latest():
        fresh_summaries = materialize(_get_fresh_summaries(lookup, commits, store))
        lookup = Lookup.of(
            lookup.rows.join(fresh_summaries, "resource_key", "left_anti"),
            "resource_key",
        )
    entries = (
        store.log.scan(lookup, commits) if log is store.log else lookup.restrict(log)
    )

    aggregations = {"snapshot_quads": F.count("g")}
    if "logged_at" in entries.columns:
        # Null for resources with imported history, which has no ingestion timestamps and is treated as pre-existing.
        aggregations["logged_since"] = F.when(
            F.count("logged_at") == F.count("commit_ts"), F.min("logged_at")
        )

    def summarize(snapshots: DataFrame) -> DataFrame:
        summaries = state.summaries(entries, snapshots, **aggregations).unionByName(
            fresh_summaries, allowMissingColumns=True
        )
        return summaries.withColumn(
            "log_commit", F.lit(commits[-1].number if commits else None)
        )

    with small_splits(store.spark):
        use_ranges = (
            bool(commits)
            and not lookup.is_small
            and not state.has_hot_quads(store.log.scan(commits=commits))
        )
        store.cache.put(state.snapshots(entries, use_ranges), summarize, batch)


@in_own_vocabulary
def refresh_requested(
    requests: DataFrame,
    log: DataFrame | Table,
    settings: Settings,
    store: Store,
    batch: str | None = None,
) -> DataFrame:
    """Run `rebuild_snapshots` for the requested resources that are routable. Payloads are ignored.

    Returns the requests with the stored snapshot's `snapshot_quads` and `modified`, plus a `reason` for failed
    requests. A request whose window closed before the resource's first entry arrived is treated as having no log, so
    the result does not depend on the progress of the other stages.
    """
    settings.require_valid()
    batch = batch or f"refresh-{uuid4().hex}"
    rebuild_snapshots(changes.filter_routable(requests, settings), log, store, batch)

    summaries = store.cache.summaries.read_batch(batch)
    summaries = summaries.select(
        "resource_key", "snapshot_quads", "modified", "logged_since"
    )
    has_no_log = F.col("modified").isNull()
    if "closed_at" in requests.columns:
        has_no_log |= F.col("logged_since") >= F.col("closed_at")
    is_unroutable = ~keys.is_routable(F.col("resource_key"), settings)
    reason = F.when(is_unroutable, changes.NO_PARTITION).when(
        has_no_log, changes.NO_LOG
    )
    return skew_join(requests, summaries, "resource_key", how="left").withColumn(
        "reason", reason
    )


def refresh_cache(
    requests: DataFrame, log: DataFrame | Table, settings: Settings, store: Store
) -> None:
    """Rebuild the requested resources without publishing events, and quarantine failed requests."""
    store.quarantine.add(
        changes.get_rejected_records(
            refresh_requested(requests, log, settings, store), CACHE
        )
    )


@in_own_vocabulary
def publish(
    requests: DataFrame,
    log: DataFrame | Table,
    settings: Settings,
    store: Store,
    batch: str | None = None,
    event_format: events.EventFormat = events.compact_body,
) -> None:
    """Rebuild the requested resources, then publish an event for each request or quarantine it with a reason.

    A request with a null or malformed payload still refreshes its resource; only its event is suppressed.
    """
    enriched = events.describe(
        refresh_requested(requests, log, settings, store, batch), settings
    )
    payload = F.col("payload")
    reason = F.col("reason")
    payload_error = F.when(payload.isNull(), changes.NULL_VALUE).when(
        F.col("statements").isNull(), changes.BAD_QUADS
    )
    rendered = (
        enriched.withColumn("reason", F.coalesce(reason, payload_error))
        .withColumn("body", F.when(reason.isNull(), event_format()))
        .withColumn(
            "reason", F.coalesce(reason, F.when(F.col("body").isNull(), EMPTY_EVENT))
        )
        .withColumn("payload", F.when(reason.isNotNull(), payload))
        .drop("statements")
    )
    with small_splits(store.spark), materialized(rendered, store.spark) as outcomes:
        store.quarantine.add(changes.get_rejected_records(outcomes, PUBLISH), batch)
        store.topics.events.add(outcomes.filter(reason.isNull()), batch)


def process_backlog(
    records: DataFrame,
    properties_file: str,
    store: Store,
    history: DataFrame | None = None,
    event_format: events.EventFormat = events.compact_body,
) -> None:
    """Run all three stages over a backlog of change records, using settings from a properties file.

    If the store has no log yet, it is seeded from `history`. Each stage is incremental, so the job can be rerun as the
    backlog grows. The store must use folder topics that no service is consuming.
    """
    settings = load_settings(store.spark, properties_file)
    with small_splits(store.spark):
        if history is not None:
            store.log.seed(history)
        apply_changes(records, settings, store)
        for forwarded, batch in _get_pending_commits(
            store.topics.aggregate, DEBOUNCE, store.topics.cache
        ):
            debounce_backlog(forwarded, settings, store, batch)
        for requests, batch in _get_pending_commits(
            store.topics.cache, PUBLISH, store.topics.events
        ):
            publish(requests, store.log, settings, store, batch, event_format)


def _get_pending_commits(
    source: FolderTopic, stage: str, target: FolderTopic
) -> list[tuple[DataFrame, str]]:
    """Return the stage's input commits that no backlog run has completed, each with its output batch label."""
    label_prefix = f"backlog_{stage}-"
    last_processed = max(
        (
            int(label.removeprefix(label_prefix))
            for label in target.labels(label_prefix)
        ),
        default=0,
    )
    return [
        (records, f"{label_prefix}{number}")
        for number, records in source.batches(after=last_processed)
    ]


def _get_fresh_summaries(
    lookup: Lookup, commits: list[Commit], store: Store
) -> DataFrame:
    """Return cached summaries at least as recent as the log's first live commit and all later commits for their key."""
    cached = store.cache.summaries.read(lookup).filter(
        F.col("log_commit") >= commits[0].number
    )
    changed = (
        store.log.scan(lookup, commits[1:])
        .groupBy("resource_key")
        .agg(F.max("commit").alias("changed_in"))
    )
    return (
        cached.join(changed, "resource_key", "left")
        .filter("zeroifnull(changed_in) <= log_commit")
        .drop("changed_in")
    )
