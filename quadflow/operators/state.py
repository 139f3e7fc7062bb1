"""Derive each resource's state, snapshot and summary from a log.

A quad's latest entry determines whether the resource contains it. Replay therefore groups by resource *and* quad, so a
container with a billion members is distributed as evenly as a billion small resources.
"""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.functions import keys, terms, times
from quadflow.functions.hashes import bucket_hash
from quadflow.operators.grouping import aggregate_by
from quadflow.operators.skew import HotGroups
from quadflow.schemas import RESOURCE_QUAD_COLUMNS, QUAD_COLUMNS
from quadflow.vocabulary import ADD, names

# These two columns distinguish nearly all quads in a log, so hashing them is enough.
HASH_COLUMNS = ("resource_key", "o")
_MAX_SEQ = 2**63 - 1


def entry_order() -> Column:
    """Return the sort key for entries: commit time, then sequence number, then add before delete."""
    return F.struct("commit_ts", "seq", "op")


def is_add() -> Column:
    """Check whether the row's `op` is an add."""
    return F.col("op") == ADD


def in_member_graphs() -> Column:
    """Check whether the quad is in the containment or membership graph. Changes to these create no new version."""
    return F.col("g").isin(names().containment_graph, names().membership_graph)


def is_own_property(predicate: str, graph: str) -> Column:
    """Check whether the quad has the given predicate and graph, and its own resource as the subject."""
    return (
        (F.col("g") == graph)
        & (F.col("p") == predicate)
        & (F.col("s") == keys.key_to_iri(F.col("resource_key")))
    )


def is_interaction_model() -> Column:
    """Check whether the quad declares the resource's interaction model. A resource exists while it has such a quad."""
    return is_own_property(names().type, names().server_graph)


def has_hot_quads(stored_log: DataFrame) -> bool:
    """Return whether any quad has so many entries that they need partial aggregation before a shuffle."""
    return bool(HotGroups.find(stored_log, *HASH_COLUMNS))


def repartition_by_bucket_range(df: DataFrame) -> DataFrame:
    """Range-partition `df` like a stored log. A large resource spans many partitions, but each quad stays in one."""
    return df.repartitionByRange(bucket_hash("resource_key"), F.xxhash64(*HASH_COLUMNS))


def aggregate_by_quad(
    df: DataFrame,
    *aggregates: Column,
    also_by: Sequence[str] = (),
    ranged: bool = False,
) -> DataFrame:
    """Aggregate by resource and quad.

    With `ranged`, the only shuffle is the one in `repartition_by_bucket_range`. A resource's rows stay together and
    compress far better, but there is no partial aggregation before the shuffle; see `has_hot_quads`.
    """
    if not ranged:
        return aggregate_by(
            df, [*RESOURCE_QUAD_COLUMNS, *also_by], *aggregates, telling=HASH_COLUMNS
        )
    partitioned = repartition_by_bucket_range(df).withColumn(
        "bucket", bucket_hash("resource_key")
    )
    return aggregate_by_quad(
        partitioned, *aggregates, also_by=[*also_by, "bucket"]
    ).drop("bucket")


def get_latest_entries(entries: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Return the latest entry for each resource and quad, including deletes."""
    latest = aggregate_by_quad(
        entries, F.max(entry_order()).alias("last"), also_by=also_by
    )
    return latest.select(*RESOURCE_QUAD_COLUMNS, *also_by, "last.*")


def replay(
    entries: DataFrame, as_of: datetime | None = None, ranged: bool = False
) -> DataFrame:
    """Return each resource's quads, now or at `as_of`, with the time of their latest add in `added_at`."""
    if as_of is not None:
        entries = entries.filter(F.col("commit_ts") <= times.timestamp_literal(as_of))
    # Encode `entry_order` as one number whose lowest bit marks a delete. This allows hash aggregation, whereas a
    # struct forces sort aggregation.
    shifted_ts = times.epoch_micros(F.col("commit_ts")).cast("decimal(19, 0)") * F.lit(
        Decimal(2**65)
    )
    sort_key = (
        shifted_ts + F.col("seq").cast("decimal(20, 0)") * 2 + (~is_add()).cast("int")
    )
    latest = aggregate_by_quad(
        entries,
        F.max(sort_key).alias("last"),
        F.max("commit_ts").alias("added_at"),
        ranged=ranged,
    )
    return latest.filter(F.col("last") % 2 == 0).drop("last")


def get_last_commits(entries: DataFrame) -> DataFrame:
    """Return each resource's `last_commit` timestamp."""
    return entries.groupBy("resource_key").agg(F.max("commit_ts").alias("last_commit"))


def get_existing_keys(entries: DataFrame) -> DataFrame:
    """Return the keys of the resources that currently exist."""
    return (
        replay(entries.filter(is_interaction_model())).select("resource_key").distinct()
    )


def get_resource_status(entries: DataFrame) -> DataFrame:
    """Return each resource in the log with its `last_commit` and whether it `exists` or has been deleted."""
    models = replay(entries.filter(is_interaction_model())).select(
        "resource_key", "added_at"
    )
    return (
        entries.select("resource_key", "commit_ts")
        .unionByName(models, allowMissingColumns=True)
        .groupBy("resource_key")
        .agg(
            F.max("commit_ts").alias("last_commit"),
            (F.count("added_at") > 0).alias("exists"),
        )
    )


def build_modified_quad(last_commit: Column) -> list[Column]:
    """Build the terms of the quad that records a resource's last commit time, to the second."""
    timestamp = F.concat(
        F.lit('"'), times.format_seconds(last_commit), F.lit(f'"^^{names().date_time}')
    )
    quad = (
        keys.key_to_iri(F.col("resource_key")),
        F.lit(names().modified),
        timestamp,
        F.lit(names().server_graph),
    )
    return [term.alias(name) for term, name in zip(quad, QUAD_COLUMNS)]


def snapshots(entries: DataFrame, ranged: bool = False) -> DataFrame:
    """Return each resource's state plus its quad from `build_modified_quad`. For `ranged`, see `aggregate_by_quad`."""
    # Emit the quad as an add that sorts last, so the same aggregation deduplicates it against an identical stored quad.
    modified_entries = get_last_commits(entries).select(
        "resource_key",
        *build_modified_quad(F.col("last_commit")),
        times.timestamp_literal(datetime.max).alias("commit_ts"),
        F.lit(_MAX_SEQ).alias("seq"),
        F.lit(ADD).alias("op"),
    )
    return replay(
        entries.select(*modified_entries.columns).unionByName(modified_entries),
        ranged=ranged,
    ).select(*RESOURCE_QUAD_COLUMNS)


def summaries(
    entries: DataFrame,
    current_quads: DataFrame | None = None,
    **extra_aggregates: Column,
) -> DataFrame:
    """Return each resource's interaction `model`, `types`, `inbox`, version times (`generated_at`) and `modified` time.

    Pass `current_quads` to skip the replay if the quads are already materialized. `extra_aggregates` are evaluated over
    the union of a resource's entries, which carry no quad here, and its current quads, which have no `commit_ts`.
    Members and contained resources are never collected.
    """
    is_type = is_own_property(names().type, names().user_graph)
    is_inbox = is_own_property(names().inbox, names().user_graph)
    property_filters = {
        "model": is_interaction_model(),
        "type": is_type,
        "inbox": is_inbox,
    }
    if current_quads is None:
        current_quads = replay(
            entries.filter(property_filters["model"] | is_type | is_inbox)
        )
    iri = F.when(F.col("o").startswith("<"), terms.strip_brackets(F.col("o")))
    properties = current_quads.select(
        "resource_key",
        "g",
        *[
            F.when(condition, iri).alias(name)
            for name, condition in property_filters.items()
        ],
    )
    commits = entries.withColumn(
        "version_ts", F.when(~in_member_graphs(), F.col("commit_ts"))
    ).drop("g")
    return aggregate_by(
        commits.unionByName(properties, allowMissingColumns=True),
        ["resource_key"],
        F.max("model").alias("model"),
        F.sort_array(F.collect_list("type")).alias("types"),
        F.max("inbox").alias("inbox"),
        F.sort_array(F.collect_set("version_ts")).alias("generated_at"),
        F.max("commit_ts").alias("modified"),
        *[aggregate.alias(name) for name, aggregate in extra_aggregates.items()],
    )


def symmetric_difference(
    expected: DataFrame,
    actual: DataFrame,
    columns: Sequence[str] = RESOURCE_QUAD_COLUMNS,
) -> DataFrame:
    """Return the rows found in only one input, with an `expected` flag indicating which. Comparison is null-safe."""
    combined = expected.select(*columns, F.lit(True).alias("side")).unionByName(
        actual.select(*columns, F.lit(False).alias("side"))
    )
    grouped = combined.groupBy(*columns).agg(
        F.bool_and("side").alias("expected"), F.bool_or("side").alias("ever")
    )
    return grouped.filter(F.col("expected") == F.col("ever")).drop("ever")
