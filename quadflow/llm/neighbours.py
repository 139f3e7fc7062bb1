"""Approximate nearest neighbour search by cosine similarity, using one robust-pruned graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clustered vectors do not cause skew. Every row is
indexed. Queries are sent to every shard in blocks, where beam search generates candidates that are scored exactly.

Null or zero vectors, vectors with a null or non-finite component, and rows with a null `vec_id` are filtered out.
Only vectors of the same dimension are compared. Rows are deduplicated, and an id with several vectors is scored by
its nearest one. Other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadflow.llm import ragged
from quadflow.llm.pruned_graph import NO_EDGE, Graph
from quadflow.sources.scratch import materialize, materialize_counted
from quadflow.sources.shipping import ship_package

QUERY_BLOCK_ROWS = 4096

_NODE_SCHEMA = "shard long, dimension int, node long, vec_ids array<long>, embedding array<double>, edges array<int>"
_SCORED_VALUES_PER_STEP = 2**21


@dataclass(frozen=True)
class GraphIndex:
    """Graph `nodes` and the number of `shards`. Each node stores a vector, its ids in the shard, and its edges."""

    nodes: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    degree: int = 32,
    beam: int = 64,
    alpha: float = 1.2,
) -> GraphIndex:
    """Index a DataFrame of `vec_id` and `embedding` in shards of about `shard_rows` rows.

    Candidates from a search of width `beam` are pruned to `degree` edges per node. A larger `alpha` prunes less.
    """
    ship_package(vectors.sparkSession)
    valid_df = _filter_valid_vectors(vectors)
    num_shards = max(1, -(-valid_df.count() // shard_rows))

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        distinct, inverse, counts = np.unique(
            _to_matrix(rows, "embedding"),
            axis=0,
            return_inverse=True,
            return_counts=True,
        )
        ids = ragged.to_list_array(
            rows["vec_id"].to_numpy()[np.argsort(inverse, kind="stable")],
            ragged.lengths_to_offsets(counts),
        )
        order = np.random.default_rng(0).permutation(len(distinct))
        graph = Graph.build(_l2_normalize(distinct[order]), degree, beam, alpha)
        key_cols = {
            name: rows[name][: len(order)] for name in ("shard", "dimension")
        } | {"node": np.arange(len(order))}
        data_cols = {
            "vec_ids": ids.take(order),
            "embedding": _to_list_array(distinct[order]),
            "edges": _to_list_array(graph.edges),
        }
        return pa.table(key_cols | data_cols)

    by_shard = (
        valid_df.distinct()
        .withColumn("shard", _assign_bucket(num_shards))
        .groupBy("shard", "dimension")
    )
    return GraphIndex(
        materialize(by_shard.applyInArrow(build_shard, _NODE_SCHEMA)), num_shards
    )


def nearest_neighbours(
    index: GraphIndex, queries: DataFrame, k: int = 5, beam: int = 96
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query (`vec_id`, `embedding`), excluding its own id.

    The output columns are `query_id`, 1-based `rank`, `vec_id` and `score`, the double-precision cosine similarity of
    the original vectors. Ties are broken by ascending `vec_id`. A wider `beam` improves recall.
    """
    return _search(index, queries, k, partial(Graph.search, beam=max(beam, k + 1)))


def exact_neighbours(index: GraphIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return the brute-force ground truth for `nearest_neighbours`, to measure `recall` on a sample of queries."""
    return _search(index, queries, k, _propose_all_nodes)


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are no exact neighbours."""
    joined_df = exact_df.join(
        approx_df.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return joined_df.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _search(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    candidate_fn: Callable[..., np.ndarray],
) -> DataFrame:
    ship_package(queries.sparkSession)
    queries, num_queries = materialize_counted(
        _filter_valid_vectors(queries).distinct()
    )
    num_blocks = max(1, -(-num_queries // QUERY_BLOCK_ROWS))
    queries_df = queries.withColumn("block", _assign_bucket(num_blocks)).withColumn(
        "shard", _explode_bucket_ids(index.shards)
    )
    nodes_df = index.nodes.withColumn("block", _explode_bucket_ids(num_blocks))

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard.sort_by("node"), k, candidate_fn)

    group_keys = ["shard", "block", "dimension"]
    cogrouped = queries_df.groupBy(*group_keys).cogroup(nodes_df.groupBy(*group_keys))
    hits_df = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    ).repartition("query_id")
    max_scores_df = hits_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return max_scores_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _search_shard(
    query_block: pa.Table,
    shard: pa.Table,
    k: int,
    candidate_fn: Callable[..., np.ndarray],
) -> pa.Table:
    """Return the top `k` rows of one shard for each query in a block."""
    if not len(query_block) or not len(shard):
        return pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    vectors = _to_matrix(shard, "embedding")
    queries = _to_matrix(query_block, "embedding")
    candidates = candidate_fn(
        Graph(_l2_normalize(vectors), _to_matrix(shard, "edges")),
        _l2_normalize(queries),
    )
    query_idx, nodes, scores = _select_top_nodes(
        _rescale_vectors(vectors), _rescale_vectors(queries), candidates, k + 1
    )

    # Keep k + 1 nodes and ids per node, since the results may include the query's own row.
    ids, id_offsets = ragged.flatten(shard["vec_ids"].combine_chunks())
    id_counts = np.minimum(np.diff(id_offsets)[nodes], k + 1)
    query_idx = np.repeat(query_idx, id_counts)
    scores = np.repeat(scores, id_counts)
    query_ids = query_block["vec_id"].to_numpy()[query_idx]
    vec_ids = ids.to_numpy()[ragged.ranges(id_offsets[nodes], id_counts)]

    order = np.lexsort((vec_ids, -scores, query_idx))
    order = order[query_ids[order] != vec_ids[order]]
    order = order[ragged.ranges(0, np.bincount(query_idx[order], minlength=1)) < k]
    return pa.table(
        {"query_id": query_ids[order], "vec_id": vec_ids[order], "score": scores[order]}
    )


def _select_top_nodes(
    vectors: np.ndarray, queries: np.ndarray, candidates: np.ndarray, count: int
) -> list[np.ndarray]:
    """Return query indices, nodes and exact cosine scores for each query's top `count` candidates, including ties."""
    norms = np.linalg.norm(vectors, axis=1)
    query_norms = np.linalg.norm(queries, axis=1)
    batch_size = 1 + _SCORED_VALUES_PER_STEP // (candidates.shape[1] * vectors.shape[1])
    results = []
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        nodes = candidates[batch]
        scores = (vectors[nodes] * queries[batch, None]).sum(axis=2) / (
            norms[nodes] * query_norms[batch, None]
        )
        scores[nodes == NO_EDGE] = -np.inf
        rows, cols = np.nonzero(
            (scores >= np.sort(scores)[:, -count:][:, :1]) & (nodes != NO_EDGE)
        )
        results.append((start + rows, nodes[rows, cols], scores[rows, cols]))
    return [np.concatenate(column) for column in zip(*results)]


def _propose_all_nodes(graph: Graph, queries: np.ndarray) -> np.ndarray:
    return np.broadcast_to(
        np.arange(len(graph.vectors)), (len(queries), len(graph.vectors))
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).withColumn("dimension", F.size("embedding"))


def _assign_bucket(count: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(count))


def _explode_bucket_ids(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _to_matrix(rows: pa.Table, column: str) -> np.ndarray:
    return rows[column].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return ragged.to_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarities stay bit-identical."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    rescaled = _rescale_vectors(vectors)
    return (rescaled / np.linalg.norm(rescaled, axis=1, keepdims=True)).astype(
        np.float32
    )
