"""Batched build and search of a shard's robust-pruned proximity graph (Subramanya et al., "DiskANN", 2019)."""

from dataclasses import dataclass

import numpy as np

from quadflow.llm import ragged

NO_EDGE = -1

_BATCH = 256
_ENTRY_POINTS = 32
_PEERS = 8
# Each beam entry is packed into an int64. From high to low bits: distance, node id, expanded flag.
_EMPTY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """Distinct unit `vectors` in random order, each with an adjacency list in `edges` padded with `NO_EDGE`."""

    vectors: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, alpha: float
    ) -> "Graph":
        """Insert nodes in batches of increasing size: search for candidates, prune them, and add reverse edges.

        Nodes in the same batch cannot find each other by search, so the nearest in-batch nodes are also candidates.
        Each adjacency list holds up to 1.5 * `degree` edges and is pruned again when reverse edges overflow it.
        """
        graph = cls(
            vectors, np.full((len(vectors), degree * 3 // 2), NO_EDGE, np.int32)
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            nodes = np.arange(
                num_inserted,
                min(num_inserted + min(1 + num_inserted // 4, _BATCH), len(vectors)),
            )
            _, expanded = cls(vectors[:num_inserted], graph.edges[:num_inserted])._walk(
                vectors[nodes], beam
            )
            similarities = vectors[nodes] @ vectors[nodes].T
            np.fill_diagonal(similarities, -np.inf)
            batch_neighbours = nodes[
                np.argsort(-similarities)[:, : min(_PEERS, len(nodes) - 1)]
            ]
            graph._prune(nodes, np.hstack([expanded, batch_neighbours]), degree, alpha)
            graph._link_back(nodes, degree, alpha)
            num_inserted += len(nodes)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` nearest visited nodes for each unit query vector, padded with `NO_EDGE`."""
        batches = np.split(queries, range(_BATCH, len(queries), _BATCH))
        return np.concatenate([self._walk(batch, beam)[0] for batch in batches])

    def _walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Expand each beam's nearest unexpanded node until none remain. Return the beams and all expanded nodes."""
        rows = np.arange(len(queries))
        # The extra last column is a sentinel indexed by `NO_EDGE`.
        visited = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)
        visited[:, NO_EDGE] = True
        beams = np.full((len(queries), beam), _EMPTY)
        expanded = []
        candidates = np.tile(
            np.arange(min(_ENTRY_POINTS, len(self.vectors))), (len(queries), 1)
        )
        while True:
            is_new = ~visited[rows[:, None], candidates]
            visited[rows[:, None], candidates] = True
            entries = (
                self._distances(queries, candidates).view(np.int32).astype(np.int64)
                << 32
                | candidates << 1
            )
            beams = np.sort(np.hstack([beams, np.where(is_new, entries, _EMPTY)]))[
                :, :beam
            ]

            nearest_unexpanded = (beams & 1).argmin(axis=1)
            selected = beams[rows, nearest_unexpanded]
            if (is_done := (selected & 1).astype(bool)).all():
                return _decode_node_ids(beams), np.stack(expanded, axis=1)
            beams[rows, nearest_unexpanded] |= 1
            expanded.append(np.where(is_done, NO_EDGE, _decode_node_ids(selected)))
            candidates = np.where(is_done[:, None], NO_EDGE, self.edges[expanded[-1]])

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Connect each node to at most `degree` of its distinct candidates, nearest first.

        A candidate is occluded if it is `alpha` times closer to a selected neighbour than to the node. A strict pass
        runs before the relaxed one, so that edges within a dense cluster cannot displace the edges leaving it.
        """
        distances = np.where(
            candidates == NO_EDGE,
            np.inf,
            self._distances(self.vectors[nodes], candidates),
        )
        order = np.argsort(distances, axis=1, kind="stable")
        candidates, distances = (
            np.take_along_axis(values, order, axis=1)
            for values in (candidates, distances)
        )
        candidate_vectors = self.vectors[candidates]
        pairwise_dist = np.abs(
            1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        )

        is_selected = np.zeros(candidates.shape, dtype=bool)
        free_slots = np.full(len(nodes), degree)
        dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
        # Cosine distance is half the squared Euclidean distance, so alpha is squared.
        for slack in (1.0, alpha**2):
            for col in range(candidates.shape[1]):
                is_unoccluded = slack * dist_to_selected[:, col] > distances[:, col]
                rows = np.flatnonzero(
                    is_unoccluded & (free_slots > 0) & ~is_selected[:, col]
                )
                is_selected[rows, col] = True
                free_slots[rows] -= 1
                tail = slice(col + 1, None)
                dist_to_selected[rows, tail] = np.minimum(
                    dist_to_selected[rows, tail], pairwise_dist[rows, col, tail]
                )
        self.edges[nodes] = NO_EDGE
        self.edges[
            np.repeat(nodes, degree - free_slots), ragged.ranges(0, degree - free_slots)
        ] = candidates[is_selected]

    def _link_back(self, nodes: np.ndarray, degree: int, alpha: float) -> None:
        max_degree, (rows, cols) = self.edges.shape[1], np.nonzero(
            self.edges[nodes] != NO_EDGE
        )
        neighbours = self.edges[nodes[rows], cols]
        is_one_way = (self.edges[neighbours] != nodes[rows, None]).all(axis=1)
        rows = rows[is_one_way]
        neighbours = neighbours[is_one_way]
        targets, new_edge_counts = np.unique(neighbours, return_counts=True)
        out_degrees = (self.edges[targets] != NO_EDGE).sum(axis=1)

        merged = np.pad(
            self.edges[targets],
            [(0, 0), (0, new_edge_counts.max(initial=0))],
            constant_values=NO_EDGE,
        )
        sources = nodes[rows][np.argsort(neighbours, kind="stable")]
        merged[
            np.repeat(np.arange(len(targets)), new_edge_counts),
            ragged.ranges(out_degrees, new_edge_counts),
        ] = sources
        self.edges[targets] = merged[:, :max_degree]

        new_degrees = out_degrees + new_edge_counts
        overflowing = np.argsort(new_degrees, kind="stable")[
            np.count_nonzero(new_degrees <= max_degree) :
        ]
        for start in range(0, len(overflowing), _BATCH):
            batch = overflowing[start : start + _BATCH]
            self._prune(
                targets[batch], merged[batch, : new_degrees[batch].max()], degree, alpha
            )

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.abs(
            1 - (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        )


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY, NO_EDGE, (entries & 0xFFFFFFFF) >> 1)
