"""Cluster near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

1. Identical shingle sets are deduplicated into one *node*.
2. Nodes that share a block of their parity sketches (see `parity`) are candidates. The lowest node id in a block is
   its *pivot*, and blocks with the same pivot form a *neighbourhood*. Every matching pair is in some neighbourhood.
3. Each task processes a *tile* of a neighbourhood: it filters pairs by Hamming distance, verifies the rest against
   the full sets, and returns only a spanning forest. Pairs are never materialized as rows.
4. After this pass, a multi-tile neighbourhood is mostly a single cluster. Its other members are compared with the
   remaining tiles only where their sizes and unshared shingle counts still allow a match.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.llm.parity import Similarity
from quadflow.llm.rows import ROW_KEY, might_contain_row_key, row_key, filter_candidates
from quadflow.llm.tasks import SLICE_BYTES, map_texts
from quadflow.operators.graphs import connected_components
from quadflow.operators.skew import HotGroups, skew_join
from quadflow.sources.scratch import materialize, materialize_measured, release

TILE_SHINGLES = 2**20
# Smaller sets count as this many shingles, which bounds the number of pairs in a tile as well as its size in bytes.
_MIN_MEMBER_WEIGHT = 4096
_SIZE_BUCKET_RATIO = 1.02
_SKETCH_SCHEMA = "struct<size:long, fingerprint:binary, keys:array<long>>"


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the lowest `doc_id` in the cluster) and `row_key` for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. Each text becomes its set of `shingle_size`-word shingles,
    or a single shingle if it has fewer words. Two rows match if their similarity is at least `threshold`. There are no
    false negatives at any threshold, but below about 0.7 the sketches stop being selective. `tile_shingles` limits
    the data held by each task and does not affect the result.

    Null or blank texts never match. Each row is compared by its own text, even if its `doc_id` is duplicated or null;
    a cluster with only null ids has a null `component_id`. Other columns are ignored. Empty input gives empty output.
    """
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    similarity = Similarity(shingle_size, Fraction(threshold).limit_denominator(10**6))
    rows, members = _build_neighbourhoods(documents, similarity)
    components = _find_components(documents, members, similarity, tile_shingles)

    labelled = materialize(
        _relabel(rows.withColumn("label", F.col("node")), components)
    )
    release(rows, members)
    component_ids = materialize(
        labelled.groupBy("label").agg(F.min(f"{ROW_KEY}.doc_id").alias("component_id"))
    )
    clustered = skew_join(labelled, component_ids, "label")
    return clustered.select(
        f"{ROW_KEY}.doc_id", F.col("size").alias("n_shingles"), "component_id", ROW_KEY
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the documents with the lowest `doc_id` per cluster (see `cluster_near_duplicates`), preserving all columns.

    Rows with the same `doc_id` and `text` are deduplicated.
    """
    clusters = cluster_near_duplicates(documents, shingle_size, threshold)
    key_counts = clusters.groupBy(
        ROW_KEY, F.expr("NOT doc_id <=> component_id AS is_copy")
    ).count()
    duplicates = materialize(key_counts.filter("is_copy OR count > 1"))

    def deduplicate(candidates: DataFrame) -> DataFrame:
        return candidates.join(
            duplicates.filter("is_copy"), ROW_KEY, "left_anti"
        ).dropDuplicates([ROW_KEY])

    return filter_candidates(documents, duplicates, deduplicate)


def _build_neighbourhoods(
    documents: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return two tables: each row's `number`, `size` and `node`, and each `pivot` with its neighbourhood's nodes."""
    sketch = map_texts(
        lambda: similarity.sketch, _SKETCH_SCHEMA, "text", slice_bytes=SLICE_BYTES // 2
    )
    # Materialize the table so the generated ids stay stable.
    numbered = documents.select(
        row_key(),
        sketch.alias("sketch"),
        F.monotonically_increasing_id().alias("number"),
    )
    sketches = materialize(numbered.select(ROW_KEY, "number", "sketch.*"))

    representatives = materialize(
        sketches.filter("size > 0")
        .groupBy("fingerprint")
        .agg(F.min("number").alias("first"))
    )
    rows = skew_join(sketches.drop("keys"), representatives, "fingerprint", how="left")
    rows = materialize(
        rows.select(
            ROW_KEY, "number", "size", F.coalesce("first", "number").alias("node")
        )
    )

    # Identical sets have identical keys, so the lowest row number for a key is always a node.
    postings = sketches.select("number", F.explode("keys").alias("key"))
    with_pivots = HotGroups.find(postings, "key").with_totals(
        postings, pivot=F.min("number"), holders=F.count("*")
    )
    candidates = materialize(
        with_pivots.filter("holders > 1").select("pivot", "number").distinct()
    )
    release(sketches, representatives)

    # A group of near-duplicates has several pivots. Merging each pivot's blocks into those of its own lowest pivot
    # keeps every pair co-located and sends most texts to a single task.
    roots = materialize(
        candidates.groupBy("number").agg(F.min("pivot")).toDF("pivot", "root")
    )
    merged = (
        skew_join(candidates, roots, "pivot")
        .selectExpr("root AS pivot", "number")
        .distinct()
    )
    members = materialize(
        merged.join(rows.filter("number = node"), "number").drop("number")
    )
    release(candidates, roots)
    return rows, members


def _find_components(
    documents: DataFrame, members: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Return the connected `component` of each matched `node`."""
    tile_counts = members.groupBy("pivot").agg(
        F.count("*").alias("count"), _tile_count(tile_shingles).alias("tiles")
    )
    tile_counts, metrics = materialize_measured(
        tile_counts.filter("count > 1").drop("count"), most_tiles=F.max("tiles")
    )
    members = materialize(
        skew_join(members, tile_counts, "pivot").withColumn("label", F.col("node"))
    )

    # Assign each member to two tiles so that all tiles of a cluster become connected.
    tile_ids = F.array_distinct(
        F.array(_assign_tile("tiles"), _assign_tile("tiles", draw=1))
    )
    assignments = members.withColumn("tile", F.explode(tile_ids)).withColumn(
        "is_probe", F.lit(True)
    )
    components = _merge_in_tiles(
        assignments,
        ["pivot", "tile"],
        _get_member_texts(documents, members),
        similarity,
    )

    if (metrics.most_tiles or 0) > 1:
        labelled = materialize(_relabel(members, components))
        multi_tile_members = labelled.filter("tiles > 1").drop("tiles")
        texts = materialize(_get_member_texts(documents, multi_tile_members))
        assignments = _build_cross_cluster_tiles(
            materialize(_filter_by_size_bound(multi_tile_members, texts, similarity)),
            tile_shingles,
        )
        merged = _merge_in_tiles(
            assignments, ["pivot", "shelf", "tile", "probe_tile"], texts, similarity
        )
        components = materialize(
            _relabel(labelled, merged)
            .selectExpr("node", "label AS component")
            .distinct()
        )
        release(labelled, texts)
    release(tile_counts, members)
    return components


def _get_member_texts(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Return the `text` for each member's `row_key`, plus a few false positives, without shuffling other documents."""
    # Cast to the stored key's exact type so the downstream join reuses this shuffle.
    join_key = row_key().cast(members.schema[ROW_KEY].dataType).alias(ROW_KEY)
    return (
        documents.select(join_key, "text")
        .filter(might_contain_row_key(members))
        .dropDuplicates([ROW_KEY])
    )


def _filter_by_size_bound(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the members that can still match, and add `reach`, the maximum size of a matching set.

    Shingles unique to one member cannot be in an intersection, and a smaller intersection requires a smaller union.
    """
    member_texts = texts.join(members.select(ROW_KEY, "node").distinct(), ROW_KEY)
    shingle_sets = member_texts.select(
        "node",
        map_texts(lambda: similarity.shingle_sets, "array<long>", "text").alias(
            "shingles"
        ),
    )
    by_shingle = shingle_sets.select(
        "node", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).filter("holders = 1")
    with_counts = members.join(
        unshared_shingles.groupBy("node").count(), "node", "left"
    )

    numerator, denominator = similarity.threshold.as_integer_ratio()
    max_match_size = F.expr(
        f"(size - zeroifnull(count)) * {numerator + denominator} div {numerator} - size"
    ).alias("reach")
    return with_counts.select(*members.columns, max_match_size).filter(
        F.col("reach") * denominator >= F.col("size") * numerator
    )


def _build_cross_cluster_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles that pair each member outside its neighbourhood's largest cluster with size-compatible members.

    Members of similar size share a bucket (`shelf`). A heavily edited duplicate, or a short text that shares only a
    footer with the others, is typically compatible with no bucket and is never compared.
    """
    cluster_sizes = members.groupBy("pivot", "label").count()
    largest_clusters = cluster_sizes.groupBy("pivot").agg(
        F.max(F.struct("count", "label"))["label"].alias("largest")
    )
    bucket_keys = ["pivot", "shelf"]
    bucketed = members.withColumn("shelf", F.floor(F.log(_SIZE_BUCKET_RATIO, "size")))
    bounds = F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(*bounds, _tile_count(tile_shingles).alias("tiles"))
        .join(largest_clusters, "pivot")
    )

    probe_condition = "label <> largest AND least_size <= reach AND size <= most_reach"
    probes = materialize(
        skew_join(members, buckets, "pivot")
        .filter(probe_condition)
        .select(*bucketed.columns, "tiles")
    )
    tile_counts = materialize(
        probes.groupBy(*bucket_keys, "tiles").agg(
            _tile_count(tile_shingles).alias("probe_tiles")
        )
    )
    probes = skew_join(probes.drop("tiles"), tile_counts, *bucket_keys).withColumn(
        "tile", F.explode(_all_tile_ids("tiles"))
    )
    probes = probes.withColumns(
        {"probe_tile": _assign_tile("probe_tiles"), "is_probe": F.lit(True)}
    )
    targets = skew_join(bucketed, tile_counts, *bucket_keys).withColumn(
        "probe_tile", F.explode(_all_tile_ids("probe_tiles"))
    )
    return probes.unionByName(
        targets.withColumns({"tile": _assign_tile("tiles"), "is_probe": F.lit(False)})
    )


def _merge_in_tiles(
    assignments: DataFrame,
    tile_keys: list[str],
    texts: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return the connected components of the labels that match within any tile."""
    text = F.make_valid_utf8("text").alias("text")
    tiles = (
        assignments.join(texts, ROW_KEY)
        .select(*tile_keys, "node", "label", "is_probe", text)
        .groupBy(*tile_keys)
    )

    def build_spanning_forest(members: pa.Table) -> pa.Table:
        members = members.sort_by([("is_probe", "descending"), ("node", "ascending")])
        labels = members["label"].to_numpy()
        n_probes = int(members["is_probe"].to_numpy().sum())
        merged = similarity.merge_linked(
            members["text"].combine_chunks(), labels, n_probes
        )
        targets, first_indices = np.unique(labels[labels != merged], return_index=True)
        return pa.table(
            {"source": merged[labels != merged][first_indices], "target": targets}
        )

    return connected_components(
        tiles.applyInArrow(build_spanning_forest, "source long, target long")
    )


def _relabel(materialized: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each `label` with its component, leaving labels absent from `components` unchanged."""
    joined = skew_join(
        materialized, components.toDF("label", "component"), "label", how="left"
    )
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )


def _tile_count(tile_shingles: int) -> Column:
    return F.ceil(F.sum(F.greatest("size", F.lit(_MIN_MEMBER_WEIGHT))) / tile_shingles)


def _assign_tile(count_column: str, draw: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(draw)), count_column)


def _all_tile_ids(count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_column) - 1)
