"""Link analysis. A link is a quad in the user graph that references a resource in the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadflow.functions import keys, terms
from quadflow.operators import graphs, state
from quadflow.operators.skew import HotGroups, skew_join
from quadflow.sources.scratch import materialize
from quadflow.vocabulary import names


def extract_links(entries: DataFrame) -> DataFrame:
    """Return the `link_count` for each `source` and `target` resource. Fragments are stripped from target IRIs."""
    return (
        _extract_endpoints(state.replay(_filter_link_entries(entries)))
        .groupBy("source", "target")
        .agg(F.count("*").alias("link_count"))
    )


def find_broken_links(entries: DataFrame) -> DataFrame:
    """Find links from existing resources to `deleted` or `unknown` targets."""
    resource_status = materialize(state.get_resource_status(entries))
    hot_sources, hot_targets = _find_hot_endpoints(entries)
    links_with_status = hot_targets.join(
        extract_links(entries),
        resource_status.withColumnRenamed("resource_key", "target"),
        "left",
    )
    existing_sources = resource_status.filter("exists").select(
        F.col("resource_key").alias("source")
    )
    is_cross_partition = keys.partition_of(F.col("source")) != keys.partition_of(
        F.col("target")
    )
    return hot_sources.join(
        links_with_status.filter(~F.col("exists").eqNullSafe(True)),
        existing_sources,
        "left_semi",
    ).select(
        F.col("source").alias("resource_key"),
        F.col("target").alias("target_key"),
        F.when(F.col("last_commit").isNull(), "unknown")
        .otherwise("deleted")
        .alias("status"),
        "link_count",
        F.col("last_commit").alias("target_last_commit"),
        F.coalesce(is_cross_partition, F.lit(True)).alias("cross_partition"),
    )


def find_linked_components(entries: DataFrame) -> DataFrame:
    """Return each existing resource with the minimum key, size and partition count of its connected component."""
    nodes, edges = _build_link_graph(entries)
    components = graphs.connected_components(edges).toDF("resource_key", "component")
    members = materialize(
        nodes.join(components, "resource_key", "left").withColumn(
            "component", F.coalesce("component", "resource_key")
        )
    )
    component_stats = members.groupBy("component").agg(
        F.min("resource_key").alias("group_key"),
        F.count("*").alias("group_size"),
        F.count_distinct(keys.partition_of(F.col("resource_key"))).alias(
            "partition_count"
        ),
    )
    return skew_join(members, component_stats, "component").drop("component")


def rank(entries: DataFrame, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute each existing resource's PageRank over the links between existing resources."""
    nodes, edges = _build_link_graph(entries)
    return graphs.page_rank(
        nodes, materialize(edges), iterations, damping
    ).withColumnRenamed("node", "resource_key")


def _filter_link_entries(entries: DataFrame) -> DataFrame:
    return entries.filter(
        (F.col("g") == names().user_graph)
        & F.col("o").startswith(f"<{names().key_prefix}")
    )


def _extract_endpoints(quads: DataFrame) -> DataFrame:
    return quads.select(
        "resource_key", F.substring_index(terms.strip_brackets(F.col("o")), "#", 1)
    ).toDF("source", "target")


def _find_hot_endpoints(entries: DataFrame) -> tuple[HotGroups, HotGroups]:
    endpoints = _extract_endpoints(_filter_link_entries(entries))
    return HotGroups.find(endpoints, "source"), HotGroups.find(endpoints, "target")


def _build_link_graph(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    nodes = materialize(state.get_existing_keys(entries))
    edges = extract_links(entries).filter(F.col("source") != F.col("target"))
    for hot_groups in _find_hot_endpoints(entries):
        edges = hot_groups.join(edges, nodes.toDF(*hot_groups.columns))
    return nodes, edges.select("source", "target")
