"""Reports on the change topics: traffic volume, affected resources, event ordering and arrival delay."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quadflow.functions import keys, nquads, sketches, times
from quadflow.operators import changes, state
from quadflow.operators.grouping import SORT_KEY, aggregate_by, with_sort_key
from quadflow.operators.skew import skew_join_many
from quadflow.schemas import RESOURCE_QUAD_COLUMNS
from quadflow.settings import Settings, in_own_vocabulary
from quadflow.vocabulary import ADD, DELETE

# An HLL sketch with 2^14 registers has a standard error of 0.8 percent and uses at most 16 KB.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def resolve_locations(records: DataFrame, settings: Settings) -> DataFrame:
    """Route each distinct resource key and add its `record_count`. Aggregates first so each key is hashed only once."""
    key_counts = (
        records.filter(F.col("resource_key").isNotNull())
        .groupBy("resource_key")
        .count()
    )
    routed = changes.route(key_counts, settings)
    return routed.withColumn("record_count", F.col("count")).drop("count")


@in_own_vocabulary
def discarded_quads(records: DataFrame, settings: Settings) -> DataFrame:
    """Count, by topic and graph, the quads in accepted records dropped because their graph does not match the topic.

    `idle_records` counts the affected records that produce no log entries at all.
    """
    parsed = changes.filter_routable(records, settings).withColumns(
        {"graph": changes.topic_graph(), "lines": changes.payload_statements(records)}
    )
    mismatched_lines = F.filter(
        "lines", lambda line: ~nquads.in_graph(line, F.col("graph"))
    )
    graphs = F.transform(
        mismatched_lines, lambda line: F.coalesce(nquads.graph_of(line), F.lit(""))
    )
    with_graphs = parsed.withColumn("graph_term", F.sort_array(graphs))
    # Duplicates are adjacent in the sorted array, so counting first occurrences counts each record once per graph.
    previous = F.array_prepend("graph_term", F.lit(None).cast("string")).alias(
        "previous"
    )
    quads = with_graphs.select(
        "topic",
        "resource_key",
        (F.array_size("graph_term") == F.array_size("lines")).alias("idle"),
        F.inline(F.arrays_zip("graph_term", previous)),
    ).filter(F.col("graph_term").isNotNull())

    is_first = ~F.col("graph_term").eqNullSafe(F.col("previous"))
    per_resource = quads.groupBy("topic", "graph_term", "resource_key").agg(
        F.count("*").alias("quad_count"),
        F.count_if(is_first).alias("record_count"),
        F.count_if(is_first & F.col("idle")).alias("idle_records"),
    )
    return per_resource.groupBy("topic", "graph_term").agg(
        *[
            F.sum(name).alias(name)
            for name in ("quad_count", "record_count", "idle_records")
        ],
        F.count("*").alias("resource_count"),
    )


def order_conflicts(records: DataFrame, settings: Settings) -> DataFrame:
    """Find quads whose final state (present or absent) differs between event-time order and arrival order."""
    latest_ops = state.aggregate_by_quad(
        changes.to_entries(records, settings),
        F.max(state.entry_order()).alias("by_time"),
        F.max(F.struct("logged_at", "seq", "op")).alias("by_arrival"),
        F.count("*").alias("entry_count"),
    )
    return latest_ops.filter(F.col("by_time.op") != F.col("by_arrival.op")).select(
        *RESOURCE_QUAD_COLUMNS,
        F.col("by_time.op").alias("op_by_time"),
        F.col("by_time.seq").alias("seq_by_time"),
        F.col("by_arrival.op").alias("op_by_arrival"),
        F.col("by_arrival.seq").alias("seq_by_arrival"),
        "entry_count",
    )


def find_reverted_adds(adds: DataFrame, deletes: DataFrame, seconds: int) -> DataFrame:
    """Join two stored entry tables, matching each add to deletes of the same quad at most `seconds` later.

    The join key includes a time bucket, so a frequently changing quad is only compared with entries close in time.
    `overtaken` is true if the delete arrived before its add.
    """
    bucket = times.window_start(F.col("commit_ts"), seconds)

    def bucket_entries(
        entries: DataFrame, op: str, alias: str, *buckets: Column
    ) -> DataFrame:
        ordering = F.struct("logged_at", "seq", "commit_ts").alias(alias)
        bucketed = entries.filter(F.col("op") == op).select(
            *RESOURCE_QUAD_COLUMNS, F.explode(F.array(*buckets)).alias("slot"), ordering
        )
        return with_sort_key(bucketed, *state.HASH_COLUMNS)

    added = bucket_entries(adds, ADD, "add", bucket)
    deleted = bucket_entries(
        deletes, DELETE, "delete", bucket, bucket - times.seconds_interval(seconds)
    )
    pairs = skew_join_many(
        added, deleted, SORT_KEY, "slot", *RESOURCE_QUAD_COLUMNS
    ).select(
        F.col("add.seq").alias("add_seq"),
        F.col("delete.seq").alias("delete_seq"),
        *RESOURCE_QUAD_COLUMNS,
        times.micros_between(F.col("add.commit_ts"), F.col("delete.commit_ts")).alias(
            "gap_micros"
        ),
        (F.col("delete") < F.col("add")).alias("overtaken"),
    )
    return pairs.filter(
        F.col("gap_micros").between(0, seconds * times.MICROS_PER_SECOND)
    )


@in_own_vocabulary
def net_changes(records: DataFrame, settings: Settings, seconds: int) -> DataFrame:
    """Merge accepted records into one net change per resource and window, listing the `added` and `deleted` quads."""
    group_cols = ["resource_key", "window_start"]
    line = F.col("line")
    is_first = F.col("position") == 0
    # Every accepted record has a first line. It is used to count records, so keep it as null if it yields no entry.
    exploded = (
        changes.filter_routable(records, settings)
        .withColumns(
            {
                "window_start": times.window_start(F.col("ts"), seconds),
                "op": changes.topic_op(),
            }
        )
        .select(
            "*",
            F.posexplode(nquads.canonical_lines(F.col("payload"))).alias(
                "position", "line"
            ),
        )
        .withColumn("line", F.when(nquads.in_graph(line, changes.topic_graph()), line))
        .filter(is_first | line.isNotNull())
    )
    net_op = F.max(F.struct("ts", "seq", "op"))["op"].alias("op")
    per_line = aggregate_by(
        exploded, [*group_cols, "line"], net_op, F.count_if(is_first).alias("records")
    )
    quad = F.substr(line, F.lit(1), F.length(line) - len(" ."))
    return aggregate_by(
        per_line,
        group_cols,
        F.sum("records").alias("record_count"),
        F.sort_array(F.collect_list(F.when(F.col("op") == ADD, quad))).alias("added"),
        F.sort_array(F.collect_list(F.when(F.col("op") == DELETE, quad))).alias(
            "deleted"
        ),
    )


def rank_busiest_resources(
    records: DataFrame, settings: Settings, seconds: int, top_n: int = 10
) -> DataFrame:
    """Return the top resources by record count for each partition and day, with the refreshes they trigger.

    Spark keeps only each task's `top_n` rows per group before the ranking shuffle.
    """
    group_cols = ["partition_name", "change_day"]
    daily_counts = (
        changes.filter_routable(records, settings)
        .groupBy(
            "resource_key",
            F.col("ts").cast("date").alias("change_day"),
            times.window_start(F.col("ts"), seconds),
        )
        .count()
        .groupBy("resource_key", "change_day")
        .agg(F.sum("count").alias("record_count"), F.count("*").alias("refresh_count"))
        .withColumn("partition_name", keys.partition_of(F.col("resource_key")))
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("record_count"), "resource_key")
    )
    top_resources = daily_counts.withColumn("place", rank).filter(
        F.col("place") <= top_n
    )
    totals = _group_by_partition_and_day(records, settings).agg(
        F.count("*").alias("total")
    )
    return top_resources.join(totals, group_cols).select(
        *group_cols,
        F.col("place").cast("long"),
        "resource_key",
        "record_count",
        "refresh_count",
        (F.col("record_count") / F.col("total")).alias("day_share"),
    )


def estimate_active_resources(records: DataFrame, settings: Settings) -> DataFrame:
    """Estimate the distinct count of changed resources per partition, daily and over a trailing 7-day window.

    The records are scanned once; weekly estimates come from the union of the daily HLL sketches.
    """
    daily = _group_by_partition_and_day(records, settings).agg(
        F.count("*").alias("record_count"),
        F.hll_sketch_agg("resource_key", SKETCH_BITS).alias("sketch"),
    )
    trailing_week = (
        Window.partitionBy("partition_name")
        .orderBy(F.unix_date("change_day"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumn(
        "week_sketch", F.hll_union_agg("sketch").over(trailing_week)
    ).select(
        "partition_name",
        "change_day",
        "record_count",
        sketches.estimate_distinct_count(F.col("sketch")).alias("day_resources"),
        sketches.estimate_distinct_count(F.col("week_sketch")).alias("week_resources"),
    )


def estimate_delay_quantiles(records: DataFrame) -> DataFrame:
    """Compute the min, max and approximate p50, p95 and p99 arrival delay per topic and arrival day."""
    percentiles = (50, 95, 99)
    delay = times.micros_between(F.col("ts"), F.col("arrived_at"))
    estimates = F.percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        records.withColumn("delay", delay)
        .groupBy("topic", F.col("arrived_at").cast("date").alias("arrival_day"))
        .agg(
            F.count("*").alias("record_count"),
            F.min("delay").alias("min_micros"),
            *[
                estimates[index].alias(f"p{percentile}_micros")
                for index, percentile in enumerate(percentiles)
            ],
            F.max("delay").alias("max_micros"),
        )
    )


def _group_by_partition_and_day(records: DataFrame, settings: Settings) -> GroupedData:
    return changes.filter_routable(records, settings).groupBy(
        keys.partition_of(F.col("resource_key")).alias("partition_name"),
        F.col("ts").cast("date").alias("change_day"),
    )
