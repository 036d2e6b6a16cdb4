"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) for maximum inner product search.

Nodes are numbered from the highest level down, so each layer is a prefix of the nodes and node 0 is the entry point.
All adjacency lists are stored in one flat array, padded with -1. Queries are searched in batches so that each step
takes only a few vectorised operations.
"""

from dataclasses import dataclass

import numpy as np

from lastleg.llm.arrays import concat_ranges, run_offsets

_SEARCH_BATCH_SIZE = 256
# Number of nodes expanded per search step. Updating the beam costs more than scoring a few extra nodes.
_EXPANSIONS = 8
# Vectors are gathered in chunks small enough to fit in the CPU cache.
_CACHED_VALUES = 100_000


@dataclass(frozen=True)
class Graph:
    """An HNSW index.

    Layer ``i`` contains the first ``layer_sizes[i]`` nodes, each with up to ``links`` neighbours (twice that in layer 0).
    """

    vectors: np.ndarray
    layer_sizes: np.ndarray
    links: int
    neighbours: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, links: int, beam: int, seed: int = 0
    ) -> "Graph":
        """Build the graph by inserting ``vectors`` in batches. Their order must be independent of their values."""
        levels = np.random.default_rng(seed).geometric(1 - 1 / links, len(vectors)) - 1
        layer_sizes = np.cumsum(np.bincount(levels)[::-1])[::-1]
        num_slots = links * (layer_sizes.sum() + layer_sizes[0])
        graph = cls(vectors, layer_sizes, links, np.full(num_slots, -1, np.int32))
        num_inserted = 1
        while num_inserted < len(vectors):
            batch = np.arange(
                num_inserted,
                min(len(vectors), num_inserted + min(num_inserted, _SEARCH_BATCH_SIZE)),
            )
            graph._insert(batch, beam)
            num_inserted += len(batch)
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a layer's adjacency lists as a view of the flat array, with one row per node."""
        start = self.links * (
            self.layer_sizes[:level].sum() + (self.layer_sizes[0] if level else 0)
        )
        max_degree = self.links if level else 2 * self.links
        return self.neighbours[
            start : start + self.layer_sizes[level] * max_degree
        ].reshape(-1, max_degree)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` nodes found for each query, unsorted and padded with -1."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layer_sizes))):
            nearest, _ = self._search_layer(
                level, queries, nearest, self.links if level else max(beam, self.links)
            )
        return nearest

    def _insert(self, batch: np.ndarray, beam: int) -> None:
        queries = self.vectors[batch]
        # The batch is not in the graph yet, so earlier nodes in the same batch are also considered as candidates.
        is_before = batch[None, :] < batch[:, None]
        peers = np.where(is_before, batch, -1)
        peer_scores = np.where(is_before, queries @ queries.T, -np.inf)
        nearest = np.zeros((len(batch), 1), np.int32)
        for level in reversed(range(len(self.layer_sizes))):
            in_layer = batch < self.layer_sizes[level]
            nearest, scores = self._search_layer(
                level, queries, nearest, beam if in_layer.any() else 1
            )
            if in_layer.any():
                candidates = _top_k_nodes(
                    np.hstack([nearest, peers])[in_layer],
                    np.hstack([scores, peer_scores])[in_layer],
                    beam,
                )
                self._connect(
                    level, batch[in_layer], self._spread_out(*candidates, self.links)
                )

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search on one layer, keeping each query's top ``beam`` nodes until all of them are expanded."""
        layer = self.layer(level)
        nodes = np.full((len(queries), beam), -1, np.int32)
        nodes[:, : entry_points.shape[1]] = entry_points
        scores = self._scores(queries, nodes)
        is_open = nodes >= 0
        # The extra last column marks the padding value -1 as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = True
        np.put_along_axis(visited, nodes, True, axis=1)

        num_expansions = min(beam, _EXPANSIONS)
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            rows = active[:, None]
            to_expand = np.argpartition(
                np.where(is_open[active], -scores[active], np.inf), num_expansions - 1
            )[:, :num_expansions]
            neighbours = np.where(
                is_open[rows, to_expand, None], layer[nodes[rows, to_expand]], -1
            )
            is_open[rows, to_expand] = False
            new_nodes = _visit_new_nodes(
                neighbours.reshape(len(active), -1), visited, rows
            )

            merged_scores = np.hstack(
                [scores[active], self._scores(queries[active], new_nodes)]
            )
            top_indices = (
                np.argpartition(merged_scores, -beam, axis=1)[:, -beam:]
                + merged_scores.shape[1] * np.arange(len(active))[:, None]
            )
            scores[active] = merged_scores.take(top_indices)
            nodes[active] = np.hstack([nodes[active], new_nodes]).take(top_indices)
            is_open[active] = np.hstack([is_open[active], new_nodes >= 0]).take(
                top_indices
            )
        return nodes, scores

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.empty((*nodes.shape, 1), np.float32)
        chunk_size = max(_CACHED_VALUES // max(nodes.shape[1] * queries.shape[1], 1), 1)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(nodes), chunk_size)
        ):
            np.matmul(
                self.vectors.take(nodes[chunk], axis=0),
                queries[chunk, :, None],
                out=scores[chunk],
            )
        return np.where(nodes >= 0, scores[:, :, 0], -np.inf)

    def _spread_out(
        self, nodes: np.ndarray, scores: np.ndarray, num_neighbours: int
    ) -> np.ndarray:
        """Select neighbours from candidates sorted by descending score, using the HNSW diversity heuristic.

        Candidates closer to the base node than to any previously selected neighbour are preferred.
        """
        vectors = self.vectors[nodes]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = nodes < 0
        for rank in range(nodes.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            nodes,
            np.argsort(is_pruned, axis=1, kind="stable")[:, :num_neighbours],
            axis=1,
        )

    def _connect(
        self, level: int, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add bidirectional edges, then prune the neighbours of any node that exceeds the maximum degree."""
        layer = self.layer(level)
        max_degree = layer.shape[1]
        layer[new_nodes, : neighbours.shape[1]] = neighbours
        order = np.argsort(neighbours, axis=None, kind="stable")[
            np.count_nonzero(neighbours < 0) :
        ]
        targets = neighbours.flat[order]
        sources = new_nodes[order // neighbours.shape[1]]
        # Hub nodes receive their reverse edges over several rounds, at most max_degree per round.
        rounds, slots = np.divmod(
            concat_ranges(0, np.diff(run_offsets(targets))), max_degree
        )
        for round_index in range(rounds.max() + 1):
            in_round = rounds == round_index
            unique_targets, rows = np.unique(targets[in_round], return_inverse=True)
            candidates = np.hstack(
                [
                    layer[unique_targets],
                    np.full(
                        (len(unique_targets), slots[in_round].max() + 1), -1, np.int32
                    ),
                ]
            )
            candidates[rows, max_degree + slots[in_round]] = sources[in_round]
            candidates = -np.sort(-candidates, axis=1)
            overflow_rows = np.flatnonzero(candidates[:, max_degree] >= 0)
            for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
                chunk = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
                scores = self._scores(
                    self.vectors[unique_targets[chunk]], candidates[chunk]
                )
                candidates[chunk, :max_degree] = self._spread_out(
                    *_top_k_nodes(candidates[chunk], scores, candidates.shape[1]),
                    max_degree,
                )
            layer[unique_targets] = candidates[:, :max_degree]


def _visit_new_nodes(
    nodes: np.ndarray, visited: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Mark ``nodes`` as visited in their ``rows`` and return the newly visited ones, deduplicated and right-aligned."""
    nodes = np.sort(np.where(visited[rows, nodes], -1, nodes))
    nodes = nodes[:, np.count_nonzero(nodes < 0, axis=1).min() :]
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
    visited[rows, nodes] = True
    return nodes


def _top_k_nodes(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(
        scores, order, axis=1
    )
