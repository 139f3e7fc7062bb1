"""Graph algorithms over edge DataFrames with `source` and `target` columns.

There is no depth limit. Traversals use path doubling, so a chain of a million edges takes twenty passes. Each pass is
materialized, which truncates the query plan, tolerates executor loss, and lets the next join detect and split
high-degree nodes. Intermediate tables are released once the next pass supersedes them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.operators.grouping import aggregate_by
from quadflow.operators.skew import HotGroups, skew_join, skew_join_many
from quadflow.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
    persisted,
    release,
)

_MAX_GROWTH_FACTOR = 4
_KEY_ORDERED_PASSES = 2


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every pair of distinct nodes connected by a path, with the shortest `distance` in hops.

    `edges` must be materialized and deduplicated.
    """
    one_hop_paths = edges.filter("source <> target").selectExpr(
        "source", "target", "1L AS distance"
    )
    paths = new_paths = _get_internal_edges(one_hop_paths)

    # `paths` holds all distances up to `max_distance`. Any longer shortest path has a prefix of exactly that length.
    # Each pass materializes only the newly connected pairs.
    max_distance, can_extend = 1, True
    while can_extend:
        extended_paths = _concatenate_paths(
            new_paths.filter(F.col("distance") == max_distance), paths
        )
        unseen_paths = _keep_shortest_paths(extended_paths.unionByName(paths)).filter(
            F.col("distance") > max_distance
        )
        new_paths, metrics = materialize_measured(
            unseen_paths, longest=F.max("distance")
        )
        paths = paths.unionByName(new_paths)
        max_distance = max_distance * 2
        can_extend = metrics.longest == max_distance
    return _keep_shortest_paths(
        _concatenate_paths(paths, one_hop_paths).unionByName(one_hop_paths)
    )


def nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from `origins`, with its nearest `origin` and the `distance` from it.

    Ties go to the smallest origin. `edges` must be materialized.
    """
    initial_labels = origins.toDF("node").selectExpr(
        "node", "0L AS distance", "node AS origin"
    )
    one_hop_paths = edges.selectExpr("source", "target", "1L AS length")
    reachable = _propagate_min_labels(
        initial_labels, _get_internal_edges(one_hop_paths)
    ).select(*initial_labels.columns)
    candidates = reachable.unionByName(_send_labels(reachable, one_hop_paths))
    nearest = aggregate_by(
        candidates, ["node"], F.min(F.struct("distance", "origin")).alias("best")
    )
    return nearest.select("node", "best.*")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` on a cycle with its strongly connected `component`, identified by one of its members.

    All nodes in a component share the same minimum ancestor and minimum descendant, so an edge whose endpoints differ
    in either is not on a cycle and is dropped. A component is complete when the two are the same node. The first pass
    orders nodes by key, which splits a hierarchy of path-like keys immediately; later passes order by hash to avoid
    worst-case key orderings.

    `edges` must be materialized.
    """
    remaining_edges = _get_internal_edges(edges)
    is_complete = F.col("above") == F.col("below")
    completed = []
    while True:
        labels = _find_min_ancestor_and_descendant(remaining_edges, seed=len(completed))
        labelled_edges = _join_endpoints(
            remaining_edges,
            labels.toDF("source", "above", "below"),
            labels.toDF("target", "up", "down"),
        )
        candidate_edges = labelled_edges.filter("above = up AND below = down").drop(
            "up", "down"
        )
        candidate_edges, metrics = materialize_measured(
            candidate_edges, undecided=F.count_if(~is_complete)
        )
        completed.append(candidate_edges.filter(is_complete).select("source", "above"))
        if not metrics.undecided:
            return (
                reduce(DataFrame.union, completed).toDF("node", "component").distinct()
            )
        remaining_edges = candidate_edges.filter(~is_complete).select(
            "source", "target"
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` adjacent to another with its weakly connected `component`, identified by one of its members.

    Each pass contracts every node into its minimum neighbour. The first passes order nodes by key, which immediately
    collapses a star centred on its minimum node; later passes order by hash, which shrinks the graph by a constant
    factor regardless of topology (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges, edge_count = materialize_counted(_to_undirected(edges))
    contractions = []
    while edge_count:
        endpoints = [F.col(endpoint).alias("key") for endpoint in edges.columns]
        sort_keys = [
            (
                F.struct(endpoint)
                if len(contractions) < _KEY_ORDERED_PASSES
                else _hash_sort_key(endpoint, len(contractions))
            )
            for endpoint in endpoints
        ]
        candidates = edges.select(
            F.explode(F.array("source", "target")).alias("node"),
            F.least(*sort_keys).alias("chosen"),
        )
        contraction = materialize(
            aggregate_by(
                candidates, ["node"], F.min("chosen")["key"].alias("component")
            )
        )
        contractions.append(contraction)
        relabelled_edges = _join_endpoints(
            edges,
            contraction.toDF("source", "one"),
            contraction.toDF("target", "other"),
        )
        previous_edges, (edges, edge_count) = edges, materialize_counted(
            _to_undirected(relabelled_edges.select("one", "other"))
        )
        release(previous_edges)

    # Compose the contractions from smallest to largest so that the large tables are joined only once.
    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        resolved = skew_join(
            contraction, components.toDF("component", "final"), "component", how="left"
        )
        components = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank `score`, `in_degree` and `out_degree` of each `node`.

    `nodes` and `edges` must be materialized, and the edges distinct. The score of dangling nodes is redistributed
    evenly. Every node gets the same base score in an iteration, so only the contributions along edges are stored.
    """
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("end", "node")
    )
    degrees = (
        endpoints.unionByName(nodes.toDF("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.count_if(F.col("end") == 1).alias("in_degree"),
            F.count_if(F.col("end") == 0).alias("out_degree"),
        )
    )
    # Shuffle numeric IDs instead of keys in each iteration. Materializing keeps the generated IDs stable.
    indexed_nodes, node_count = materialize_counted(
        degrees.withColumn("id", F.monotonically_increasing_id())
    )
    sources = indexed_nodes.selectExpr("node AS source", "id", "out_degree")
    targets = indexed_nodes.selectExpr("node AS target", "id AS target_id")
    indexed_edges = _join_endpoints(edges, sources, targets)
    weighted_edges = materialize(
        indexed_edges.select(
            "id", "target_id", (damping / F.col("out_degree")).alias("weight")
        )
    )

    hot_groups = HotGroups.find(weighted_edges, "id")
    incoming_score = F.coalesce("inflow", F.lit(0.0))
    base_score = 1 / max(node_count, 1)
    inflow = weighted_edges.select("id", F.lit(0.0).alias("inflow")).limit(0)
    with persisted(hot_groups.partitioned(weighted_edges)) as cached_edges:
        for _ in range(iterations):
            contributions = hot_groups.join(cached_edges, inflow, "left").groupBy(
                F.col("target_id").alias("id")
            )
            next_inflow = contributions.agg(
                F.sum(F.col("weight") * (base_score + incoming_score)).alias("inflow")
            )
            previous_inflow, (inflow, metrics) = inflow, materialize_measured(
                next_inflow, total=F.sum("inflow")
            )
            release(previous_inflow)
            base_score = (1 - (metrics.total or 0.0)) / max(node_count, 1)
    scored_nodes = indexed_nodes.join(inflow, "id", "left").withColumn(
        "score", base_score + incoming_score
    )
    return scored_nodes.select("node", "score", "in_degree", "out_degree")


def _get_internal_edges(edges: DataFrame) -> DataFrame:
    """Return the edges into non-leaf nodes. Only these need iterating over, and a hierarchy has few of them."""
    non_leaf_nodes = edges.select(F.col("source").alias("target")).distinct()
    return materialize(
        skew_join(edges, non_leaf_nodes, "target", how="left_semi").select(
            *edges.columns
        )
    )


def _join_endpoints(
    edges: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Join materialized edges to two lookup tables, unique on `source` and `target` respectively."""
    return HotGroups.find(edges, "target").join(
        skew_join(edges, sources, "source"), targets
    )


def _concatenate_paths(first: DataFrame, second: DataFrame) -> DataFrame:
    # Force a sort-merge join: path tables have few distinct keys and compress well, so their small file size could
    # trigger an oversized broadcast.
    prefixes = first.selectExpr(
        "source AS start", "target AS source", "distance AS head"
    ).hint("merge")
    joined = skew_join_many(prefixes, second, "source").filter("start <> target")
    return joined.selectExpr("start AS source", "target", "head + distance AS distance")


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("source", "target").agg(F.min("distance").alias("distance"))


def _to_undirected(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least(*edges.columns).alias("source"),
        F.greatest(*edges.columns).alias("target"),
    )
    return ordered.filter("source <> target").distinct()


def _hash_sort_key(key: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(key, F.lit(seed)).alias("hash"), key.alias("key"))


def _send_labels(labels: DataFrame, jumps: DataFrame) -> DataFrame:
    """Send each node's label to the targets of its jumps, adding the jump `length` to `distance`."""
    messages = skew_join(jumps, labels.withColumnRenamed("node", "source"), "source")
    return messages.selectExpr(
        "target AS node", "distance + length AS distance", "origin"
    )


def _propagate_min_labels(labels: DataFrame, jumps: DataFrame) -> DataFrame:
    """Propagate the minimum (`distance`, `origin`) label along jumps of equal `length` until convergence.

    After each pass the jumps are doubled with a self-join, unless that would grow the graph too much, for example at a
    node with high in-degree and out-degree. Propagation then continues at the current jump length with the same result.
    Returns the labelled nodes with their `incoming` and `outgoing` jump counts from the last pass.
    """
    min_label = F.expr(
        "min(if(origin IS NULL, NULL, struct(distance, origin, is_new))) AS best"
    )
    degrees = [
        F.expr("count_if(side = 0) AS outgoing"),
        F.expr("count_if(side = 1) AS incoming"),
    ]
    metric_exprs = {
        "improved": F.count("is_new"),
        "jumps": F.sum("incoming"),
        "double_jumps": F.expr("sum(double(incoming) * outgoing)"),
    }
    max_jumps, superseded = None, []
    while True:
        messages = _send_labels(labels, jumps).selectExpr("*", "true AS is_new")
        endpoints = jumps.selectExpr(
            "posexplode(array(source, target)) AS (side, node)"
        )
        combined = messages.unionByName(labels, allowMissingColumns=True).unionByName(
            endpoints, allowMissingColumns=True
        )
        nodes = aggregate_by(combined, ["node"], min_label, *degrees).selectExpr(
            "node", "best.*", "incoming", "outgoing"
        )
        nodes, metrics = materialize_measured(nodes, **metric_exprs)
        release(*superseded)
        labelled_nodes = nodes.filter("origin IS NOT NULL")
        superseded = [nodes]
        if not metrics.improved or not metrics.double_jumps:
            return labelled_nodes
        labels = labelled_nodes.drop("is_new", "incoming", "outgoing")
        max_jumps = max_jumps or _MAX_GROWTH_FACTOR * metrics.jumps
        if metrics.double_jumps <= max_jumps:
            chained_jumps = skew_join_many(
                jumps,
                jumps.selectExpr("source AS target", "target AS beyond"),
                "target",
            )
            superseded.append(jumps)
            jumps = materialize(
                chained_jumps.selectExpr(
                    "source", "beyond AS target", "2 * length AS length"
                ).distinct()
            )


def _find_min_ancestor_and_descendant(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's minimum ancestor (`above`) and descendant (`below`), counting the node itself as both.

    The graph and its reverse are traversed together as a disjoint union. A node on a cycle has incoming and outgoing
    jumps of every length, so nodes that lack either after the last pass are dropped.
    """

    def orient_edges(forward: bool, *endpoints: str) -> DataFrame:
        nodes = [
            F.struct(F.lit(forward).alias("forward"), F.col(endpoint).alias("key"))
            for endpoint in endpoints
        ]
        return edges.select(*nodes).toDF("source", "target")

    combined_edges = orient_edges(True, "source", "target").union(
        orient_edges(False, "target", "source")
    )
    nodes = combined_edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    sort_key = _hash_sort_key(F.col("node.key"), seed) if seed else F.struct("node.key")
    initial_labels = nodes.withColumns({"distance": F.lit(0), "origin": sort_key})
    labelled_nodes = _propagate_min_labels(
        initial_labels, combined_edges.withColumn("length", F.lit(0))
    )
    min_labels = labelled_nodes.filter("incoming > 0 AND outgoing > 0").selectExpr(
        "node.*", "origin.key AS relative"
    )
    min_ancestor, min_descendant = (
        F.max(F.when(F.col("forward") == forward, F.col("relative")))
        for forward in (True, False)
    )
    return materialize(
        aggregate_by(
            min_labels,
            ["key"],
            min_ancestor.alias("above"),
            min_descendant.alias("below"),
        )
    )
