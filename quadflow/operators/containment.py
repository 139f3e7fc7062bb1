"""List, traverse and validate the containment hierarchy in the current state of a log.

The hierarchy is not assumed to be a tree: lost records can cause orphans, multiple parents and cycles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadflow.functions import keys, nquads, terms
from quadflow.operators import graphs, state
from quadflow.operators.skew import UNBOUNDED_FRAME, HotGroups, running_count, skew_join
from quadflow.sources.scratch import materialize, materialize_counted, release
from quadflow.vocabulary import CONTAINMENT_DELETE, names

PAGE_SIZE = 50
# Minimum fraction of the remaining edges that a leaf aggregation pass must remove.
_LEAF_AGGREGATION_THRESHOLD = 1 / 3


def edge_entries(entries: DataFrame) -> DataFrame:
    """Return the log entries in which a resource declares that it contains another."""
    return entries.filter(
        state.is_own_property(names().contains, names().containment_graph)
        & terms.is_iri(F.col("o"))
    )


def edges(entries: DataFrame) -> DataFrame:
    """Return the current edges from container key (`source`) to child key (`target`). Neither resource has to exist."""
    current_quads = state.replay(edge_entries(entries))
    return current_quads.select(
        F.col("resource_key").alias("source"),
        terms.strip_brackets(F.col("o")).alias("target"),
    )


def hot_parents(entries: DataFrame) -> HotGroups:
    """Find the containers with enough children to cause skew, keyed by `source`."""
    return HotGroups.find(
        entries.filter(F.col("g") == names().containment_graph), "resource_key"
    ).named("source")


def paginate_children(entries: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each container's children in key order."""
    hot_groups = hot_parents(entries)
    ranked = hot_groups.running(
        edges(entries),
        ["source"],
        ["target"],
        rank=running_count(),
        child_count=running_count(UNBOUNDED_FRAME),
    )
    return ranked.selectExpr(
        "source AS container_key",
        "target AS child_key",
        f"(rank - 1) div {page_size:d} + 1 AS page_no",
        f"(rank - 1) % {page_size:d} + 1 AS page_position",
        f"(child_count - 1) div {page_size:d} + 1 AS page_count",
        "child_count",
    )


def audit_containment(entries: DataFrame) -> DataFrame:
    """Check the integrity of the hierarchy and return one row per resource and `problem`.

    - `orphan`: an existing non-root resource has no parent.
    - `dangling`: a child does not exist.
    - `dead_parent`: an existing resource has a parent that does not exist.
    - `many_parents`: a child has more than one parent.
    """
    existing_keys = materialize(state.get_existing_keys(entries))
    hot_groups = hot_parents(entries)
    parents = hot_groups.join(
        edges(entries),
        existing_keys.toDF("source").withColumn("parent_exists", F.lit(True)),
        "left",
    )
    resource_stats = (
        parents.withColumnRenamed("target", "resource_key")
        .unionByName(
            existing_keys.withColumn("exists", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("resource_key")
        .agg(
            F.count("source").alias("parent_count"),
            F.min("source").alias("first_parent"),
            F.count("parent_exists").alias("live_parents"),
            (F.count("exists") > 0).alias("exists"),
        )
    )
    exists = F.col("exists")
    parent_count = F.col("parent_count")
    problems = F.array(
        F.when(
            exists & (parent_count == 0) & ~keys.is_root(F.col("resource_key")),
            "orphan",
        ),
        F.when(~exists, "dangling"),
        F.when(exists & (F.col("live_parents") < parent_count), "dead_parent"),
        F.when(parent_count > 1, "many_parents"),
    )
    check_results = resource_stats.select(
        "resource_key",
        F.explode(problems).alias("problem"),
        "parent_count",
        "first_parent",
    )
    return check_results.filter(F.col("problem").isNotNull())


def find_ancestors(entries: DataFrame) -> DataFrame:
    """Return every (resource, ancestor) pair with its shortest `distance`."""
    paths = graphs.shortest_paths(materialize(edges(entries)))
    return paths.select(
        F.col("target").alias("resource_key"),
        F.col("source").alias("ancestor_key"),
        "distance",
    )


def subtree_totals(entries: DataFrame) -> DataFrame:
    """Aggregate over all descendants of each container, counting each once even if several paths reach it.

    Single-parent leaves are rolled up into their parents for as long as this shrinks the graph quickly. The transitive
    closure is computed only for the remaining nodes.
    """
    resource_stats = (
        state.get_latest_entries(entries)
        .groupBy(F.col("resource_key").alias("target"))
        .agg(
            F.bool_or(state.is_add() & state.is_interaction_model())
            .cast("long")
            .alias("existing_count"),
            F.count_if(state.is_add()).alias("state_quads"),
            F.max("commit_ts").alias("last_change"),
        )
    )
    remaining_edges, edge_count = materialize_counted(
        edges(entries).filter("source <> target")
    )
    children = (
        remaining_edges.select("target")
        .distinct()
        .join(resource_stats, "target", "left")
    )
    # Contribution of `target` to its ancestors: height 0 is the node itself, greater heights are rolled-up descendants.
    weights = materialize(
        children.selectExpr("*", "1L AS descendant_count", "0L AS height")
    )

    while edge_count:
        endpoints = remaining_edges.selectExpr(
            "posexplode(array(source, target)) AS (is_child, target)", "source"
        )
        is_leaf = F.expr("count(*) = 1 AND min(is_child) = 1 AS is_leaf")
        leaves = (
            endpoints.groupBy("target")
            .agg(F.min("source").alias("source"), is_leaf)
            .filter("is_leaf")
        )
        leaves, leaf_count = materialize_counted(
            leaves.selectExpr("source", "target", "1L AS distance")
        )
        if leaf_count < _LEAF_AGGREGATION_THRESHOLD * edge_count:
            break
        weights = weights.unionByName(
            materialize(_roll_up_weights(leaves.join(weights, "target")))
        )
        previous_edges = remaining_edges
        remaining_edges = materialize(
            skew_join(remaining_edges, leaves, "target", how="left_anti")
        )
        release(previous_edges, leaves)
        edge_count -= leaf_count

    weighted_paths = HotGroups.find(remaining_edges, "target").join(
        graphs.shortest_paths(remaining_edges), weights
    )
    totals = _aggregate_weights(
        _roll_up_weights(weighted_paths).unionByName(weights.filter("height > 0"))
    )
    return totals.withColumnRenamed("target", "resource_key")


def compute_depths(entries: DataFrame) -> DataFrame:
    """Return each existing resource's nearest root (`root_key`) and `depth`, both null if no root reaches it."""
    existing_keys = materialize(state.get_existing_keys(entries))
    all_edges = materialize(edges(entries))
    reachable = _find_reachable_from_roots(
        existing_keys, all_edges, HotGroups.find(all_edges, "target")
    )
    return existing_keys.join(
        reachable.toDF("resource_key", "depth", "root_key"), "resource_key", "left"
    )


def find_unreachable_edges(entries: DataFrame) -> DataFrame:
    """Find the edges into existing resources that descend from a deleted container and are unreachable from any root.

    Each row has the unreachable `resource_key`, its `parent_key`, and the nearest `deleted_ancestor` with its
    `distance`.
    """
    resource_status = materialize(state.get_resource_status(entries))
    all_edges = materialize(edges(entries))
    existing_keys = resource_status.filter("exists").select("resource_key")
    deleted_keys = resource_status.filter(~F.col("exists")).select("resource_key")

    hot_children = HotGroups.find(all_edges, "target")
    reachable = _find_reachable_from_roots(
        existing_keys, all_edges, hot_children
    ).select(F.col("node").alias("target"))
    descendants = graphs.nearest_origins(
        deleted_keys, materialize(hot_children.join(all_edges, reachable, "left_anti"))
    )
    unreachable = descendants.toDF("target", "distance", "deleted_ancestor").join(
        existing_keys.toDF("target"), "target"
    )
    return hot_children.join(all_edges, unreachable).withColumnsRenamed(
        {"source": "parent_key", "target": "resource_key"}
    )


def build_delete_records(edges_to_delete: DataFrame) -> DataFrame:
    """Build a containment delete record, keyed by parent, for each edge from `parent_key` to `resource_key`."""
    statement = nquads.format_statement(
        keys.key_to_iri(F.col("parent_key")),
        F.lit(names().contains),
        keys.key_to_iri(F.col("resource_key")),
        F.lit(names().containment_graph),
    )
    return edges_to_delete.select(
        F.lit(CONTAINMENT_DELETE).alias("topic"),
        F.col("parent_key").alias("resource_key"),
        statement.alias("payload"),
    )


def find_cycles(entries: DataFrame) -> DataFrame:
    """Find the resources that directly or transitively contain themselves, grouped by strongly connected component."""
    all_edges = materialize(edges(entries))
    members = materialize(
        graphs.strongly_connected_components(all_edges).toDF(
            "resource_key", "component"
        )
    )
    component_stats = members.groupBy("component").agg(
        F.min("resource_key").alias("group_key"), F.count("*").alias("group_size")
    )
    self_loops = all_edges.filter(F.col("source") == F.col("target")).toDF(
        "resource_key", "itself"
    )
    return (
        skew_join(members, component_stats, "component")
        .join(self_loops, "resource_key", "left")
        .select(
            "resource_key",
            "group_key",
            "group_size",
            F.col("itself").isNotNull().alias("contains_itself"),
        )
    )


def _roll_up_weights(weighted_paths: DataFrame) -> DataFrame:
    """Roll up the weights of each `target` into its ancestor `source`, adding `distance` to the height."""
    return _aggregate_weights(
        weighted_paths.withColumns(
            {"target": F.col("source"), "height": F.col("height") + F.col("distance")}
        )
    )


def _aggregate_weights(weights: DataFrame) -> DataFrame:
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("descendant_count", "existing_count", "state_quads")
    ]
    return weights.groupBy("target").agg(
        *sums, *[F.max(name).alias(name) for name in ("height", "last_change")]
    )


def _find_reachable_from_roots(
    existing_keys: DataFrame, all_edges: DataFrame, hot_children: HotGroups
) -> DataFrame:
    """Find the nodes reachable from existing roots through existing resources.

    Filtering edges on `target` is sufficient, since every visited source is an existing root or an earlier target.
    """
    edges_to_existing = materialize(
        hot_children.join(all_edges, existing_keys.toDF("target"), "left_semi")
    )
    return graphs.nearest_origins(
        existing_keys.filter(keys.is_root(F.col("resource_key"))), edges_to_existing
    )
