"""Log rewrites: compaction, rollback, partition renaming and purging of deleted resources."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.functions import keys, terms, times
from quadflow.functions.hashes import multiset_hash, sha256_hex
from quadflow.operators import state
from quadflow.operators.grouping import aggregate_by
from quadflow.operators.lookup import Lookup
from quadflow.operators.skew import skew_join
from quadflow.schemas import ENTRY_COLUMNS, RESOURCE_QUAD_COLUMNS, QUAD_COLUMNS
from quadflow.sources.splits import small_splits
from quadflow.vocabulary import ADD, DELETE, names


def compact_entries(entries: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the entries needed to reconstruct any state from `cutoff` onward.

    Retains all later entries, each quad's latest entry up to the cutoff if it is an add, and each resource's final
    entries, which preserve its modification time. The result is range-partitioned by bucket.
    """
    is_recent = F.col("commit_ts") > times.timestamp_literal(cutoff)
    extra_columns = [
        column for column in entries.columns if column not in ENTRY_COLUMNS
    ]
    latest_entry = F.max(F.struct("commit_ts", "seq", "op", *extra_columns)).alias(
        "last"
    )
    # Each recent entry forms its own group, so one aggregation both compacts old entries and removes duplicates.
    tagged = entries.withColumn("recent", F.when(is_recent, state.entry_order()))
    ranged = not state.has_hot_quads(entries)
    compacted = state.aggregate_by_quad(
        tagged, latest_entry, also_by=["recent"], ranged=ranged
    ).select(*RESOURCE_QUAD_COLUMNS, "last.*")
    compacted = compacted if ranged else state.repartition_by_bucket_range(compacted)

    # A record that deletes several quads yields entries that all tie for last.
    final_positions = aggregate_by(
        entries, ["resource_key"], F.max(state.entry_order()).alias("final")
    )
    final_positions = final_positions.select("resource_key", "final.*").filter(
        is_old_delete := ~is_recent & ~state.is_add()
    )
    final_deletes = skew_join(
        entries.filter(is_old_delete),
        final_positions,
        *final_positions.columns,
        how="left_semi",
    ).distinct()
    return (
        compacted.filter(~is_old_delete)
        .unionByName(state.repartition_by_bucket_range(final_deletes))
        .select(*entries.columns)
    )


def find_changed_snapshots(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the resources whose state or last commit differs between two logs."""
    combined = left.select(*ENTRY_COLUMNS, F.lit(True).alias("is_first")).unionByName(
        right.select(*ENTRY_COLUMNS, F.lit(False).alias("is_first"))
    )
    side_filters = {"one": F.col("is_first"), "other": ~F.col("is_first")}
    differs = (
        _last_entry_is_add(side_filters["one"])
        != _last_entry_is_add(side_filters["other"])
    ).alias("differs")
    last_commits = [
        F.max(F.when(condition, F.col("commit_ts"))).alias(name)
        for name, condition in side_filters.items()
    ]
    changed = (F.bool_or("differs") | ~F.max("one").eqNullSafe(F.max("other"))).alias(
        "changed"
    )
    quads = state.aggregate_by_quad(
        combined, differs, *last_commits, ranged=not state.has_hot_quads(combined)
    )
    return quads.groupBy("resource_key").agg(changed).filter("changed").drop("changed")


def have_same_entries(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two logs are equal as multisets, by row count and a 128-bit hash. No entries are shuffled."""
    digest = sha256_hex(*ENTRY_COLUMNS).alias("digest")
    left_checksum, right_checksum = (
        log.select(digest).agg(F.count("*"), multiset_hash(F.col("digest"))).first()
        for log in (left, right)
    )
    return tuple(left_checksum) == tuple(right_checksum)


def deduplicate_entries(stored_log: DataFrame) -> DataFrame:
    """Remove duplicate entries from a stored log. Full rows are shuffled only if their hash occurs more than once."""
    hashed = stored_log.select(*ENTRY_COLUMNS, F.xxhash64(*ENTRY_COLUMNS).alias("hash"))
    hex_key = {"hash": F.hex("hash")}
    entries = hashed.withColumns(hex_key)
    hash_counts = hashed.groupBy("hash").count()
    with small_splits(stored_log.sparkSession):
        duplicates = Lookup.of(
            hash_counts.filter("count > 1").withColumns(hex_key), "hash"
        )
        return (
            duplicates.exclude(entries)
            .unionByName(duplicates.restrict(entries).distinct())
            .select(*ENTRY_COLUMNS)
        )


def build_compensating_changes(entries: DataFrame, as_of: datetime) -> DataFrame:
    """Build the adds and deletes that roll every resource back to `as_of`, with each quad's `changed_at`."""
    quad_states = state.aggregate_by_quad(
        entries,
        _last_entry_is_add(F.col("commit_ts") <= times.timestamp_literal(as_of)).alias(
            "held_then"
        ),
        F.max(state.entry_order()).alias("last"),
    )
    return quad_states.filter(F.col("held_then") != (F.col("last.op") == ADD)).select(
        *RESOURCE_QUAD_COLUMNS,
        F.when(F.col("held_then"), ADD).otherwise(DELETE).alias("op"),
        F.col("last.commit_ts").alias("changed_at"),
    )


def with_partition_renamed(
    entries: DataFrame, old_name: str, new_name: str
) -> DataFrame:
    """Rename a partition in keys and IRIs. Literals and longer names with the same prefix are left unchanged.

    `moved` flags entries whose key changed, and `rewritten` flags entries with any change.
    """
    old_root = names().key_prefix + old_name
    new_root = names().key_prefix + new_name

    def replace_root(column: str, condition: Column, prefix: str) -> Column:
        suffix = F.substr(F.col(column), F.lit(len(prefix + old_root) + 1))
        return F.when(condition, F.concat(F.lit(prefix + new_root), suffix)).otherwise(
            F.col(column)
        )

    key_matches = (F.col("resource_key") == old_root) | F.col(
        "resource_key"
    ).startswith(f"{old_root}/")
    columns = {
        "resource_key": replace_root("resource_key", key_matches, ""),
        "moved": key_matches,
        "rewritten": key_matches,
    }
    for term in QUAD_COLUMNS:
        iri_matches = F.substring(term, 1, len(old_root) + 2).isin(
            *[f"<{old_root}{delimiter}" for delimiter in "/#>"]
        )
        columns[term] = replace_root(term, iri_matches, "<")
        columns["rewritten"] |= iri_matches
    return entries.withColumns(columns)


def find_deleted_before(entries: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the deleted resources whose `last_commit` is before `cutoff`."""
    is_expired = ~F.col("exists") & (
        F.col("last_commit") < times.timestamp_literal(cutoff)
    )
    return (
        state.get_resource_status(entries)
        .filter(is_expired)
        .select("resource_key", "last_commit")
    )


def build_purge_report(
    purged_resources: DataFrame,
    purged_entries: DataFrame,
    remaining_entries: DataFrame,
    cache_files: DataFrame,
) -> DataFrame:
    """Report what was removed for each purged resource and how many resources still reference it.

    `purged_resources` should be a materialized table.
    """
    entry_counts = (
        purged_entries.select(*ENTRY_COLUMNS)
        .distinct()
        .groupBy("resource_key")
        .agg(F.count("*").alias("entry_count"))
    )
    purged_iris = purged_resources.select(
        keys.key_to_iri(F.col("resource_key")).alias("o")
    )
    reference_counts = (
        state.replay(skew_join(remaining_entries, purged_iris, "o", how="left_semi"))
        .groupBy("o")
        .agg(F.count_distinct("resource_key").alias("still_referenced"))
        .select(
            terms.strip_brackets(F.col("o")).alias("resource_key"), "still_referenced"
        )
    )
    return (
        purged_resources.join(entry_counts, "resource_key")
        .join(
            cache_files.select("resource_key", F.lit(True).alias("had_cache")),
            "resource_key",
            "left",
        )
        .join(reference_counts, "resource_key", "left")
        .fillna({"had_cache": False, "still_referenced": 0})
    )


def _last_entry_is_add(condition: Column) -> Column:
    """Build an aggregate that checks whether a quad's latest entry matching `condition` is an add."""
    return F.max(F.when(condition, state.entry_order()))["op"].eqNullSafe(ADD)
