"""Log profiling: storage usage, vocabulary usage, term statistics and ill-typed literals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.functions import keys, sketches, terms
from quadflow.operators import state
from quadflow.schemas import ENTRY_COLUMNS, RESOURCE_QUAD_COLUMNS, QUAD_COLUMNS

# 2^16 HyperLogLog registers give a standard error of 0.4 percent in at most 64 KB.
SKETCH_BITS = 16
ALL_GRAPHS = "all"


def summarize_object_terms(entries: DataFrame) -> DataFrame:
    """Return each distinct object term with its `kind`, lexical form, language, datatype and entry count.

    Terms are aggregated first, so each distinct term is decoded only once.
    """
    term_counts = (
        entries.select("o", "seq", _fingerprint())
        .distinct()
        .groupBy("o")
        .agg(F.count("*").alias("entry_count"))
    )
    term, kind = F.col("o"), F.col("kind")
    return term_counts.withColumn("kind", terms.kind_of(term)).select(
        "o",
        "kind",
        terms.extract_lexical_form(term, kind).alias("lexical"),
        F.when(kind == "literal", terms.extract_language_tag(term)).alias("lang"),
        F.when(kind == "literal", terms.extract_datatype(term)).alias("datatype"),
        "entry_count",
    )


def find_ill_typed_literals(entries: DataFrame) -> DataFrame:
    """Find the current quads whose literal is invalid for its `datatype`. Entries are filtered before replay."""
    violated_datatype = terms.violated_datatype(F.col("o"))
    return state.replay(entries.filter(violated_datatype.isNotNull())).select(
        *RESOURCE_QUAD_COLUMNS, violated_datatype.alias("datatype")
    )


def compute_store_usage(entries: DataFrame) -> DataFrame:
    """Compute the log size, current state size and resource with the longest log for each partition."""
    quad_bytes = sum(F.octet_length(term).cast("long") for term in QUAD_COLUMNS)
    log_stats = (
        entries.select(
            "resource_key",
            "commit_ts",
            "seq",
            _fingerprint(),
            quad_bytes.alias("bytes"),
        )
        .distinct()
        .groupBy("resource_key")
        .agg(
            F.count_distinct("commit_ts").alias("commit_count"),
            F.count("*").alias("entry_count"),
            F.sum("bytes").alias("log_bytes"),
        )
    )
    state_stats = (
        state.get_latest_entries(entries)
        .groupBy("resource_key")
        .agg(
            F.bool_or(state.is_add() & state.is_interaction_model()).alias("exists"),
            F.count_if(state.is_add()).alias("state_quads"),
            F.sum(F.when(state.is_add(), quad_bytes).otherwise(0)).alias("state_bytes"),
        )
    )
    sum_columns = (
        "commit_count",
        "entry_count",
        "state_quads",
        "log_bytes",
        "state_bytes",
    )
    return (
        log_stats.join(state_stats, "resource_key")
        .groupBy(_partition_name())
        .agg(
            F.count("*").alias("resource_count"),
            F.count_if("exists").alias("existing_count"),
            *[F.sum(name).alias(name) for name in sum_columns],
            F.max("entry_count").alias("longest_log"),
            F.min(F.struct(-F.col("entry_count"), "resource_key"))[
                "resource_key"
            ].alias("longest_log_key"),
        )
    )


def compute_vocabulary_usage(entries: DataFrame) -> DataFrame:
    """Compute predicate usage statistics for the current state, per partition and graph.

    Each quad is unpivoted into a row for its resource, subject and object. This yields three distinct counts in one
    shuffle, and literal counts and languages are derived from the distinct objects.
    """
    group_columns = ["partition_name", "g", "p"]
    role_columns = ("resource_key", "s", "o")
    count_columns = (
        "quad_count",
        "resource_count",
        "subject_count",
        "object_count",
        "literal_count",
    )
    unpivoted = state.replay(entries).select(
        _partition_name(),
        "g",
        "p",
        F.posexplode(F.array(*role_columns)).alias("role", "value"),
    )
    is_resource, is_subject, is_object = (
        F.col("role") == position for position in range(len(role_columns))
    )
    is_literal = is_object & terms.is_literal(F.col("value"))
    return (
        unpivoted.groupBy(*group_columns, "role", "value")
        .count()
        .groupBy(
            *group_columns,
            F.when(is_literal, terms.extract_language_tag(F.col("value"))).alias(
                "language"
            ),
        )
        .agg(
            F.sum(F.when(is_object, F.col("count")).otherwise(0)).alias("quad_count"),
            F.count_if(is_resource).alias("resource_count"),
            F.count_if(is_subject).alias("subject_count"),
            F.count_if(is_object).alias("object_count"),
            F.sum(F.when(is_literal, F.col("count")).otherwise(0)).alias(
                "literal_count"
            ),
        )
        .groupBy(*group_columns)
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            F.sort_array(F.collect_list("language")).alias("languages"),
        )
    )


def estimate_cardinalities(entries: DataFrame) -> DataFrame:
    """Estimate distinct counts of resources, subjects, objects and quads in the log, per graph and overall (`all`).

    The log is scanned once; the per-graph sketches are merged for the total.
    """
    columns_by_metric = {
        "resources": ["resource_key"],
        "subjects": ["s"],
        "objects": ["o"],
        "quads": RESOURCE_QUAD_COLUMNS,
    }
    per_graph = entries.groupBy("g").agg(
        *[
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS).alias(name)
            for name, columns in columns_by_metric.items()
        ],
        F.min("commit_ts").alias("first_commit"),
        F.max("commit_ts").alias("last_commit"),
    )
    return (
        per_graph.withColumn("graph_term", F.explode(F.array("g", F.lit(ALL_GRAPHS))))
        .groupBy("graph_term")
        .agg(
            *[
                sketches.estimate_distinct_count(F.hll_union_agg(name)).alias(name)
                for name in columns_by_metric
            ],
            F.min("first_commit").alias("first_commit"),
            F.max("last_commit").alias("last_commit"),
        )
    )


def _partition_name() -> Column:
    return keys.partition_or_empty(F.col("resource_key")).alias("partition_name")


def _fingerprint() -> Column:
    """Return a hash that distinguishes entries from the same record (same `seq`) without shuffling their text."""
    return F.xxhash64(*ENTRY_COLUMNS).alias("fingerprint")
