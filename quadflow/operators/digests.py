"""Serialization-independent snapshot digests for comparing a store with its replica.

Two snapshots have the same digest if they differ only in quad order, blank node labels, escaping, language tag case or
an explicit `xsd:string`. The converse holds unless the digest is marked `ambiguous`: in highly regular graphs, linked
blank nodes with indistinguishable neighbourhoods can form non-isomorphic structures with the same digest.

Digests are built from sums of hashes, so Spark can use partial aggregation and never sorts or collects a snapshot. They
detect accidental corruption, not deliberate tampering.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadflow.functions import terms
from quadflow.functions.hashes import multiset_hash, sha256_hex
from quadflow.operators.colouring import (
    NODE_KEY_COLUMNS,
    node_colours,
    with_quad_hashes,
)
from quadflow.operators.skew import HotGroups
from quadflow.schemas import QUAD_COLUMNS
from quadflow.sources.scratch import materialize


def compute_snapshot_digests(snapshots: DataFrame) -> DataFrame:
    """Compute each resource's `digest`, along with its `quad_count`, `blank_nodes` count and `ambiguous` flag."""
    quads = snapshots.select(
        "resource_key",
        *[terms.normalize_term(F.col(term)).alias(term) for term in QUAD_COLUMNS]
    )
    labels = F.array(
        *[F.when(terms.is_blank(F.col(term)), F.col(term)) for term in QUAD_COLUMNS]
    )
    blank_labels = F.when(F.array_max(labels).isNotNull(), labels)
    equality_flags = [
        (F.col(left) == F.col(right)).cast("string")
        for left, right in combinations(QUAD_COLUMNS, 2)
    ]
    shape_hash = sha256_hex(
        *[F.when(~terms.is_blank(F.col(term)), F.col(term)) for term in QUAD_COLUMNS],
        F.concat_ws("", *equality_flags)
    )
    quad_shapes = materialize(
        quads.select(
            "resource_key", shape_hash.alias("shape"), blank_labels.alias("blanks")
        ).distinct()
    )

    node_occurrences = materialize(
        quad_shapes.select(
            "*", F.posexplode("blanks").alias("position", "node")
        ).dropna(subset="node")
    )
    hot_nodes = HotGroups.find(node_occurrences, *NODE_KEY_COLUMNS)
    colours = materialize(node_colours(node_occurrences, hot_nodes))
    blank_quad_hashes = (
        with_quad_hashes(hot_nodes.join(node_occurrences, colours))
        .select("resource_key", "blanks", "hash")
        .distinct()
    )
    ground_quad_hashes = quad_shapes.filter(F.col("blanks").isNull()).withColumnRenamed(
        "shape", "hash"
    )
    return (
        ground_quad_hashes.unionByName(blank_quad_hashes)
        .unionByName(colours, allowMissingColumns=True)
        .groupBy("resource_key")
        .agg(
            F.count("hash").alias("quad_count"),
            F.count("node").alias("blank_nodes"),
            multiset_hash(F.col("hash")).alias("digest"),
            (F.count_if("is_ambiguous") > 0).alias("ambiguous"),
        )
    )
