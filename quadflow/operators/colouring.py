"""Colour refinement that identifies blank nodes by a snapshot's graph structure instead of by their labels.

A node's colour is the hash of its neighbourhood, recomputed until its component's colour count stops growing. Most
nodes share no quad with another and need only one iteration. Small components are refined within a single task, however
many iterations they need. Only large components require a distributed pass per iteration.

The input is a DataFrame of *mentions*, one per blank node occurrence: `resource_key`, the quad's `shape`, its four
`blanks` (null for other terms), and the occurrence's `position` and label (`node`).
"""

from functools import reduce

import numpy as np
import pandas as pd
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadflow.functions.hashes import multiset_hash, sha256_hex
from quadflow.operators.graphs import connected_components
from quadflow.operators.skew import HotGroups, skew_join
from quadflow.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
    release,
)
from quadflow.sources.shipping import ship_package

NODE_KEY_COLUMNS = ("resource_key", "node")
# In-task and distributed refinement give different colours, so digests are only comparable under the same limit.
MENTIONS_PER_TASK = 10_000


def node_colours(mentions: DataFrame, hot_nodes: HotGroups) -> DataFrame:
    """Compute each node's `colour`, and set `is_ambiguous` if any two nodes in its component share a colour."""
    initial = mentions.groupBy(*NODE_KEY_COLUMNS).agg(
        multiset_hash(sha256_hex("position", "shape")).alias("colour")
    )
    anchor = F.struct("resource_key", F.array_min("blanks").alias("node"))
    components = connected_components(
        mentions.select(
            F.struct(*NODE_KEY_COLUMNS).alias("source"), anchor.alias("target")
        )
    )
    nodes = materialize(
        initial.join(
            components.select("node.*", "component"), list(NODE_KEY_COLUMNS), "left"
        )
    )

    connected = materialize(
        hot_nodes.join(mentions, nodes.where("component IS NOT NULL"))
    )
    sizes, stats = materialize_measured(
        connected.groupBy("component").count(), largest=F.max("count")
    )
    with_sizes = skew_join(connected, sizes, "component")
    refined = _refine_in_tasks(with_sizes.where(F.col("count") <= MENTIONS_PER_TASK))
    if (stats.largest or 0) > MENTIONS_PER_TASK:
        large_components = materialize(
            with_sizes.where(F.col("count") > MENTIONS_PER_TASK).drop("count")
        )
        refined = refined.unionByName(_refine_in_passes(large_components, hot_nodes))

    # Refinement alone cannot distinguish a 6-cycle from two 3-cycles, so mix in a hash of the component's colours.
    refined = materialize(refined.join(nodes.drop("colour"), list(NODE_KEY_COLUMNS)))
    component_hashes = refined.groupBy("component").agg(
        multiset_hash(sha256_hex("colour")).alias("whole"),
        (F.count_distinct("colour") < F.count("*")).alias("is_ambiguous"),
    )
    coloured = skew_join(refined, component_hashes, "component").withColumn(
        "colour", sha256_hex("colour", "whole")
    )
    isolated = nodes.where("component IS NULL").withColumn("is_ambiguous", F.lit(False))
    return isolated.unionByName(coloured.drop("whole")).drop("component")


def with_quad_hashes(coloured: DataFrame) -> DataFrame:
    """Add each mention's quad `hash`, with colours in place of blank node labels. A quad has at most four mentions."""
    quad_window = Window.partitionBy("shape", "resource_key", "blanks")
    colours = F.sort_array(
        F.collect_list(F.struct("position", "colour")).over(quad_window)
    )["colour"]
    return coloured.withColumn("colours", F.array_join(colours, " ")).withColumn(
        "hash", sha256_hex("shape", "colours")
    )


def _refine_in_tasks(mentions: DataFrame) -> DataFrame:
    ship_package(mentions.sparkSession)
    hash_cols = F.xxhash64("shape", "blanks").alias("quad"), F.xxhash64(
        "shape", "position"
    ).alias("role")
    components = mentions.select("component", *NODE_KEY_COLUMNS, *hash_cols).groupBy(
        "component"
    )
    return components.applyInPandas(
        _refine_component, "resource_key string, node string, colour string"
    )


def _refine_component(mentions: pd.DataFrame) -> pd.DataFrame:
    (node_ids, labels), (quad_ids, _) = pd.factorize(mentions["node"]), pd.factorize(
        mentions["quad"]
    )
    roles = mentions["role"].to_numpy().view(np.uint64)
    colours = np.zeros(len(labels), np.uint64)
    num_colours = 0
    while num_colours < (num_colours := len(pd.unique(colours))):
        quad_hashes = np.zeros(len(mentions), np.uint64)
        np.add.at(quad_hashes, quad_ids, hash_array(roles ^ colours[node_ids]))
        colours = hash_array(colours)
        np.add.at(colours, node_ids, hash_array(roles + quad_hashes[quad_ids]))
    key = mentions["resource_key"].iloc[0]
    return pd.DataFrame(
        {"resource_key": key, "node": labels, "colour": colours.astype(str)}
    )


def _refine_in_passes(coloured: DataFrame, hot_nodes: HotGroups) -> DataFrame:
    """Refine in distributed passes. Convergence is checked per component, so its colours are independent of others."""
    mentions = coloured.drop("colour", "component")
    hot_components = HotGroups.find(coloured, "component")
    colour = multiset_hash(sha256_hex("position", "hash")).alias("colour")
    num_colours = F.count_distinct("colour")
    is_active = (
        (num_colours > F.count_distinct("previous")) & (num_colours < F.count("*"))
    ).alias("goes_on")
    converged, superseded = [], []
    while True:
        by_node = with_quad_hashes(coloured).groupBy(
            *NODE_KEY_COLUMNS, "component", F.expr("colour AS previous")
        )
        refined = materialize(by_node.agg(colour))
        release(*superseded)
        active, active_count = materialize_counted(
            refined.groupBy("component").agg(is_active).where("goes_on")
        )
        colours = refined.drop("previous")
        superseded = [refined, active]
        if not active_count:
            return reduce(DataFrame.unionByName, converged, colours).drop("component")
        converged.append(materialize(hot_components.join(colours, active, "left_anti")))
        coloured = hot_nodes.join(
            mentions, hot_components.join(colours, active, "left_semi")
        )
