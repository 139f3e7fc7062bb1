"""Routing and validation of change records, and conversion of their payloads to log entries.

These are all narrow transformations that also work on streaming DataFrames.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.functions import keys, nquads
from quadflow.settings import Settings, in_own_vocabulary
from quadflow.vocabulary import CHANGE_TOPICS, names

NULL_VALUE = "null_value"
BAD_QUADS = "bad_quads"
NO_PARTITION = "no_partition"
NO_LOG = "no_log"


def topic_graph() -> Column:
    """Return the graph that the record's topic is allowed to modify."""
    return _lookup_by_topic({topic: names().graph_of(topic) for topic in CHANGE_TOPICS})


def topic_op() -> Column:
    """Return the operation for the record's topic."""
    return _lookup_by_topic(CHANGE_TOPICS)


def merge_topics(by_topic: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-topic DataFrames of change records, adding a `topic` column. Duplicates are kept."""
    unknown = sorted(by_topic.keys() - CHANGE_TOPICS.keys())
    if unknown:
        raise ValueError(f"not change topics: {', '.join(unknown)}")
    return reduce(
        DataFrame.unionByName,
        [df.withColumn("topic", F.lit(topic)) for topic, df in by_topic.items()],
    )


@in_own_vocabulary
def route(records: DataFrame, settings: Settings) -> DataFrame:
    """Add columns derived from the key: `partition_name`, `routable`, `in_domain`, `storage_dir` and `external_id`."""
    key = F.col("resource_key")
    return records.withColumns(
        {
            "partition_name": keys.partition_of(key),
            "routable": keys.is_routable(key, settings),
            "in_domain": keys.in_domain(key),
            "storage_dir": keys.storage_dir(key, settings),
            "external_id": keys.external_id(key, settings),
        }
    )


def filter_routable(df: DataFrame, settings: Settings) -> DataFrame:
    """Keep the rows whose key belongs to a configured partition."""
    return df.filter(keys.is_routable(F.col("resource_key"), settings))


def validate_records(records: DataFrame, settings: Settings) -> DataFrame:
    """Add a rejection `reason` (null for valid records) and a `canonical` flag that avoids reparsing the payload.

    A single malformed line invalidates the whole record.
    """
    payload = F.col("payload")
    reason = (
        F.when(payload.isNull(), NULL_VALUE)
        .when(~F.col("canonical") & ~nquads.is_well_formed(payload), BAD_QUADS)
        .when(~keys.is_routable(F.col("resource_key"), settings), NO_PARTITION)
    )
    return records.withColumn("canonical", nquads.is_canonical(payload)).withColumn(
        "reason", reason
    )


def get_rejected_records(validated: DataFrame, stage: Column | str) -> DataFrame:
    """Return records with a rejection `reason`, adding `stage` and, for bad quads, `first_bad_line` and `bad_lines`."""
    checks = F.when(F.col("reason") == BAD_QUADS, nquads.line_checks(F.col("payload")))
    rejected = validated.filter(F.col("reason").isNotNull()).withColumn(
        "checks", checks
    )
    return rejected.withColumns(
        {
            "stage": F.lit(stage),
            "first_bad_line": F.array_position("checks", False),
            "bad_lines": F.array_size(F.array_remove("checks", True)).cast("long"),
        }
    ).drop("checks")


def payload_statements(records: DataFrame) -> Column:
    """Return the payload's distinct statements, or null if it cannot be parsed."""
    return nquads.parse_statements(
        F.col("payload"), F.col("canonical") if "canonical" in records.columns else None
    )


def entry_count(validated: DataFrame) -> Column:
    """Return the number of log entries a validated record produces, or 0 if it was rejected."""
    statements = F.filter(
        payload_statements(validated), lambda line: nquads.in_graph(line, topic_graph())
    )
    return (
        F.when(F.col("reason").isNull(), F.array_size(statements))
        .otherwise(0)
        .cast("long")
    )


@in_own_vocabulary
def to_entries(records: DataFrame, settings: Settings) -> DataFrame:
    """Convert each valid record to one log entry per distinct quad in its topic's graph.

    `ts` becomes `commit_ts` and `arrived_at` becomes `logged_at`. Rejected records produce no entries.
    """
    return routable_to_entries(filter_routable(records, settings))


def routable_to_entries(records: DataFrame) -> DataFrame:
    """Like `to_entries`, for records that are known to be routable."""
    line, graph = F.col("line"), F.col("g")
    lines = records.withColumns({"op": topic_op(), "g": topic_graph()}).select(
        "seq",
        "resource_key",
        "ts",
        "arrived_at",
        "op",
        graph,
        F.explode(payload_statements(records)).alias("line"),
    )
    return lines.filter(nquads.in_graph(line, graph)).select(
        "seq",
        "resource_key",
        F.col("ts").alias("commit_ts"),
        "op",
        *nquads.triple_columns(line),
        graph,
        F.col("arrived_at").alias("logged_at"),
    )


def explode_quads(df: DataFrame, text_col: str, *passthrough_cols: str) -> DataFrame:
    """Explode an N-Quads text column into one row per distinct quad. Null or malformed text produces no rows."""
    lines = df.select(
        *passthrough_cols,
        F.explode(nquads.parse_statements(F.col(text_col))).alias("line"),
    )
    return lines.select(*passthrough_cols, *nquads.quad_columns(F.col("line")))


def numbered_quads(records: DataFrame) -> DataFrame:
    """Return each parseable payload's distinct quads, in any graph, with the line number of their first occurrence.

    Sorting a payload's lines makes duplicates adjacent, so they can be removed without a shuffle.
    """
    lines = records.select(
        "seq", "resource_key", nquads.canonical_lines(F.col("payload")).alias("line")
    )
    numbered = F.arrays_zip(
        "line", F.sequence(F.lit(1), F.array_size("line")).alias("line_no")
    )
    ordered = lines.select(
        "seq", "resource_key", F.sort_array(numbered).alias("ordered")
    )
    with_previous = F.arrays_zip(
        "ordered", F.array_prepend("ordered.line", "").alias("previous")
    )
    pairs = ordered.select(
        "seq", "resource_key", F.inline(with_previous).alias("this", "previous")
    )

    line = F.col("this.line")
    deduplicated = pairs.filter((line != F.col("previous")) & nquads.is_statement(line))
    return deduplicated.select(
        "seq",
        F.col("this.line_no").cast("long").alias("line_no"),
        "resource_key",
        *nquads.quad_columns(line),
    )


def _lookup_by_topic(values: Mapping[str, str]) -> Column:
    return F.coalesce(
        *[F.when(F.col("topic") == topic, value) for topic, value in values.items()]
    )
