"""Hierarchical navigable small-world (HNSW) graph for a single shard (Malkov and Yashunin, 2018).

Nodes are numbered by descending level, so each layer contains a prefix of them and node 0 is the entry point. Each
layer is a neighbour matrix padded with -1. Searches and insertions are vectorized in batches, one per matrix row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tripgauge.llm.batches import sizes_to_offsets

# Number of searches per vectorized batch. Each search stores one visited flag per node.
BATCH_SIZE = 256


def _gather_columns(values: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return np.take_along_axis(values, columns, axis=1)


def _max_degree_per_layer(n_layers: int, degree: int) -> list[int]:
    return [2 * degree] + [degree] * (n_layers - 1)


def _pairwise_squared_distances(points: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between the rows of a matrix, or of each matrix in a batch."""
    centred = points - points[..., :1, :]
    gram = centred @ centred.swapaxes(-1, -2)
    squared_norms = np.diagonal(gram, axis1=-2, axis2=-1)
    return squared_norms[..., :, None] + squared_norms[..., None, :] - 2 * gram


@dataclass(frozen=True)
class HNSWGraph:
    """An HNSW graph's node vectors and layers, bottom layer first. All distances are squared."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @staticmethod
    def build(vectors: np.ndarray, degree: int, beam: int) -> HNSWGraph:
        """Build a graph from distinct, randomly ordered vectors, in batches no larger than the current graph."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        shapes = zip(layer_sizes, _max_degree_per_layer(len(layer_sizes), degree))
        graph = HNSWGraph(vectors, [np.full(shape, -1, np.int32) for shape in shapes])
        n_inserted = 1
        for level in reversed(range(len(layer_sizes))):
            while n_inserted < layer_sizes[level]:
                batch = np.arange(
                    n_inserted,
                    min(n_inserted + min(n_inserted, BATCH_SIZE), layer_sizes[level]),
                )
                graph._insert(batch, level, degree, beam)
                n_inserted += len(batch)
        return graph

    @staticmethod
    def from_flat(
        vectors: np.ndarray,
        neighbours: np.ndarray,
        layer_sizes: np.ndarray,
        degree: int,
    ) -> HNSWGraph:
        """Reconstruct a graph from the flattened, concatenated layers in ``neighbours``."""
        max_degrees = _max_degree_per_layer(len(layer_sizes), degree)
        flat_layers = np.split(
            neighbours, sizes_to_offsets(layer_sizes * max_degrees)[1:-1]
        )
        return HNSWGraph(
            vectors,
            [
                flat.reshape(-1, max_degree)
                for flat, max_degree in zip(flat_layers, max_degrees)
            ],
        )

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest nodes (unsorted, padded with -1) and their distances."""
        return self._beam_search(
            self.layers[0], queries, self._descend(queries, 0), beam
        )

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point at ``level`` by greedily searching the layers above it."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:level:-1]:
            entry_points, _ = self._beam_search(layer, queries, entry_points, 1)
        return entry_points

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the squared distances from each point to its row of ``nodes``, with infinity for -1 padding."""
        distances = np.full(nodes.shape, np.inf)
        rows, columns = np.nonzero(nodes >= 0)
        differences = self.vectors[nodes[rows, columns]]
        differences -= points[rows]
        distances[rows, columns] = np.einsum("ij,ij->i", differences, differences)
        return distances

    def _beam_search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each query's nearest unexpanded node until its ``beam`` nearest visited nodes are all expanded."""
        nodes = np.full((len(queries), beam), -1, np.int32)
        distances = np.full((len(queries), beam), np.inf)
        frontier_distances = distances.copy()
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        active = np.arange(len(queries))
        neighbours = entry_points
        while len(active):
            neighbours = np.where(visited[active[:, None], neighbours], -1, neighbours)
            visited[active[:, None], neighbours] = True
            new_distances = self._distances(queries[active], neighbours)
            candidate_distances = np.hstack([distances[active], new_distances])
            top_idx = np.argpartition(candidate_distances, beam - 1, axis=1)[:, :beam]
            nodes[active], distances[active] = _gather_columns(
                np.hstack([nodes[active], neighbours]), top_idx
            ), _gather_columns(candidate_distances, top_idx)
            frontier_distances[active] = _gather_columns(
                np.hstack([frontier_distances[active], new_distances]), top_idx
            )

            active = active[np.isfinite(frontier_distances[active]).any(axis=1)]
            nearest = frontier_distances[active].argmin(axis=1)
            frontier_distances[active, nearest] = np.inf
            neighbours = layer[nodes[active, nearest]]
        return nodes, distances

    def _insert(self, batch: np.ndarray, level: int, degree: int, beam: int) -> None:
        """Insert a batch of nodes. They aren't reachable in the graph yet, so they are also compared pairwise."""
        points = self.vectors[batch]
        pairwise_distances = _pairwise_squared_distances(points)
        np.fill_diagonal(pairwise_distances, np.inf)
        batch_neighbours = batch[
            np.argsort(pairwise_distances, axis=1)[:, : min(degree, len(batch) - 1)]
        ]
        entry_points = self._descend(points, level)
        for layer in self.layers[level::-1]:
            entry_points, _ = self._beam_search(layer, points, entry_points, beam)
            selected = self._diverse_neighbours(
                batch, np.hstack([entry_points, batch_neighbours]), degree
            )
            layer[batch, :degree] = selected
            self._link_back(layer, np.repeat(batch, degree), selected.ravel())

    def _diverse_neighbours(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours nearest first, skipping candidates closer to a selected neighbour than to the node."""
        distances = self._distances(self.vectors[nodes], candidates)
        pairwise_distances = _pairwise_squared_distances(self.vectors[candidates])
        rows = np.arange(len(nodes))
        selected = np.full((len(nodes), max_degree), -1, np.int32)
        for slot in range(max_degree):
            nearest = distances.argmin(axis=1)
            selected[:, slot] = np.where(
                np.isfinite(distances[rows, nearest]), candidates[rows, nearest], -1
            )
            distances[rows, nearest] = np.inf
            distances[pairwise_distances[rows, nearest] < distances] = np.inf
        return selected

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add the reverse of each new edge, then reselect neighbours for nodes that exceed the maximum degree."""
        is_missing = (targets >= 0) & (layer[targets] != sources[:, None]).all(axis=1)
        order = np.flatnonzero(is_missing)[
            np.argsort(targets[is_missing], kind="stable")
        ]
        nodes, offsets, counts = np.unique(
            targets[order], return_index=True, return_counts=True
        )
        max_degree = layer.shape[1]
        old_degrees = (layer[nodes] >= 0).sum(axis=1)
        merged = np.pad(
            layer[nodes], [(0, 0), (0, counts.max(initial=0))], constant_values=-1
        )
        rows = np.repeat(np.arange(len(nodes)), counts)
        merged[rows, old_degrees[rows] + np.arange(len(order)) - offsets[rows]] = (
            sources[order]
        )
        layer[nodes], new_degrees = merged[:, :max_degree], old_degrees + counts
        for new_degree in np.unique(new_degrees[new_degrees > max_degree]):
            to_prune = new_degrees == new_degree
            layer[nodes[to_prune]] = self._diverse_neighbours(
                nodes[to_prune], merged[to_prune, :new_degree], max_degree
            )
