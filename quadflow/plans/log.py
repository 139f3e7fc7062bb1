"""Plans over the change log: current and historical state, versions, and reports on log size and content."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quadflow.jobs import exports
from quadflow.operators import digests, history, inventory, state
from quadflow.sources.inputs import read_log
from quadflow.store import Store


def rebuild_snapshots(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Rebuild every resource's snapshot from the log, e.g. to recover from cache loss."""
    return Store(spark, output).save(
        "snapshots", state.snapshots(read_log(spark, tables))
    )


def rebuild_summaries(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Rebuild every resource's JSON summary: interaction model, types, inbox, version times and last modified time."""
    return exports.export_summaries(read_log(spark, tables), Store(spark, output))


def state_as_of(
    spark: SparkSession, tables: str, moment: datetime = datetime(2024, 2, 1)
) -> DataFrame:
    """Replay the log to reconstruct the state of all resources as of `moment`."""
    return state.replay(read_log(spark, tables), as_of=moment)


def resource_versions(spark: SparkSession, tables: str) -> DataFrame:
    """List each resource's versions with their validity intervals."""
    return history.build_versions(read_log(spark, tables))


def version_contents(spark: SparkSession, tables: str) -> DataFrame:
    """Build the full content of every resource version, for an archive that serves historical versions."""
    return history.build_version_contents(read_log(spark, tables))


def version_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Diff each version against the previous one, for a resource's history page."""
    return history.compute_version_changes(read_log(spark, tables))


def quad_lifetimes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save each quad's validity intervals, so that point-in-time queries become simple lookups."""
    return Store(spark, output).save(
        "quad_lifetimes", history.compute_validity_intervals(read_log(spark, tables))
    )


def redundant_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Find no-op log entries, which indicate redelivery or faulty producers."""
    return history.find_redundant_entries(read_log(spark, tables))


def canonical_snapshot_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Compute snapshot digests that ignore blank node labels, escaping and order, to verify a copy of the store."""
    return digests.compute_snapshot_digests(state.snapshots(read_log(spark, tables)))


def decode_object_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Parse every object term in the log into its kind, decoded value, language and datatype."""
    return inventory.summarize_object_terms(read_log(spark, tables))


def ill_typed_literals(spark: SparkSession, tables: str) -> DataFrame:
    """List the current literals whose lexical form is invalid for their datatype."""
    return inventory.find_ill_typed_literals(read_log(spark, tables))


def store_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each partition's log size with its current state size to identify compaction candidates."""
    return inventory.compute_store_usage(read_log(spark, tables))


def vocabulary_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize predicate usage per partition and graph."""
    return inventory.compute_vocabulary_usage(read_log(spark, tables))


def approx_log_cardinalities(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct counts of resources, subjects, objects and quads per graph across the entire log."""
    return inventory.estimate_cardinalities(read_log(spark, tables))
