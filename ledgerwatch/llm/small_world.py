"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are in random order, and each layer holds the first 1/`links` of the layer below. Node 0 is
therefore the entry point, and each layer is a flat array with a fixed number of slots per node.
Unused slots are padded with self-loops. Searches are vectorized so that each step takes a few array
operations, and nodes are inserted in batches as in ParlayANN (Manohar et al., 2024).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MAX_VALUES_PER_BATCH = 1 << 22
_EXPANDED_PER_STEP = 8
_GROWTH_PER_BATCH = 0.25


@dataclass(frozen=True)
class HnswGraph:
    """The indexed points and one adjacency array per layer, bottom layer first."""

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> HnswGraph:
        """Build a graph with up to `links` neighbours per node and layer, doubled in the bottom one.

        The bottom layer has an extra slot that links all nodes in a ring to guarantee reachability.
        """
        sizes = _layer_sizes(len(vectors), links)
        widths = [2 * links, *[links] * (len(sizes) - 1)]
        layers = [
            _node_indices(size).repeat(width, axis=1)
            for size, width in zip(sizes, widths)
        ]
        graph, num_inserted = cls(vectors.astype(float), layers), 1
        while num_inserted < len(vectors):
            top_layer = sum(size > num_inserted for size in sizes) - 1
            batch_size = min(
                1 + int(num_inserted * _GROWTH_PER_BATCH), graph._walks_at_once(beam)
            )
            nodes = np.arange(
                num_inserted,
                min(num_inserted + batch_size, sizes[top_layer]),
                dtype=np.int32,
            )
            graph._insert(nodes, top_layer, beam)
            num_inserted += len(nodes)
        layers[0] = np.hstack([layers[0], np.roll(_node_indices(len(vectors)), 1)])
        return graph

    @classmethod
    def from_flat(
        cls,
        vectors: np.ndarray,
        offsets: np.ndarray,
        neighbours: np.ndarray,
        links: int,
    ) -> HnswGraph:
        """Rebuild a graph from the arrays returned by `flat`."""
        layers, first_slot = [], 0
        for size in _layer_sizes(len(vectors), links):
            width = links if layers else 2 * links + 1
            layers.append(
                neighbours[
                    offsets[:size, None] + np.arange(first_slot, first_slot + width)
                ]
            )
            first_slot += width
        return cls(vectors.astype(float), layers)

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return per-node offsets and all neighbour slots, ordered by node and then by layer."""
        sources = np.concatenate(
            [np.indices(layer.shape)[0].ravel() for layer in self.layers]
        )
        slots = np.concatenate([layer.ravel() for layer in self.layers])
        offsets = np.append(0, np.cumsum(np.bincount(sources))).astype(np.int32)
        return offsets, slots[np.argsort(sources, kind="stable")]

    def search(
        self, queries: np.ndarray, beam: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield up to `beam` approximate nearest nodes by inner product per query, in batches."""
        beam = min(beam, len(self.points))
        batch_size = self._walks_at_once(beam)
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            yield batch, self._walk(
                0, queries[batch], self._descend(queries[batch], 0), beam
            )[0]

    def _walks_at_once(self, beam: int) -> int:
        num_nodes, dimensions = self.points.shape
        return max(
            1,
            _MAX_VALUES_PER_BATCH // max(beam * max(beam, dimensions), num_nodes // 4),
        )

    def _descend(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """Find each query's entry point into `layer` by greedily searching the layers above."""
        entry_points = np.zeros(len(queries), np.int32)
        for upper_layer in range(len(self.layers) - 1, layer, -1):
            entry_points = self._walk(upper_layer, queries, entry_points, 1)[0][:, 0]
        return entry_points

    def _walk(
        self, layer: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer until each query's top `beam` nodes are all expanded.

        Return those nodes and their scores, best first. Unfilled positions have a score of -inf.
        """
        neighbours = self.layers[layer]
        active = np.arange(len(queries))
        nodes = entry_points[:, None].repeat(beam, axis=1)
        scores = np.full(nodes.shape, -np.inf)
        scores[:, 0] = np.einsum("ij,ij->i", queries, self.points[entry_points])
        unexpanded = scores > -np.inf
        unvisited = np.ones(len(queries) * len(neighbours), bool)
        unvisited[active * len(neighbours) + entry_points] = False

        while len(active):
            candidates, is_new = [], []
            for _ in range(min(beam, _EXPANDED_PER_STEP)):
                best = unexpanded[active].argmax(axis=1)
                unexpanded[active, best] = False
                candidates.append(neighbours[nodes[active, best]])
                flat_indices = active[:, None] * len(neighbours) + candidates[-1]
                is_new.append(
                    unvisited[flat_indices] & _unique_ring_link_mask(candidates[-1])
                )
                unvisited[flat_indices] = False
            candidates = np.hstack(candidates)
            is_new = np.hstack(is_new)
            merged_scores = np.hstack(
                [scores[active], self._scores(queries[active], candidates, is_new)]
            )
            top_indices = (
                _top_k_indices(merged_scores, beam)
                + merged_scores.shape[1] * np.arange(len(active))[:, None]
            )
            scores[active] = merged_scores.take(top_indices)
            nodes[active] = np.hstack([nodes[active], candidates]).take(top_indices)
            unexpanded[active] = np.hstack([unexpanded[active], is_new]).take(
                top_indices
            )
            active = active[unexpanded[active].any(axis=1)]
        return nodes, scores

    def _scores(
        self, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return each query's inner products with its row of nodes, or -inf where `mask` is false."""
        scores = np.empty(nodes.shape)
        # Small batches stay in the CPU cache between the gather and the multiplication.
        for batch in (slice(start, start + 8) for start in range(0, len(nodes), 8)):
            scores[batch] = (
                self.points.take(nodes[batch], axis=0) @ queries[batch, :, None]
            )[..., 0]
        return np.where(mask, scores, -np.inf)

    def _insert(self, nodes: np.ndarray, top_layer: int, beam: int) -> None:
        """Link new nodes to each other and to existing nodes found by beam search."""
        points = self.points[nodes]
        pairwise_scores = points @ points.T
        np.fill_diagonal(pairwise_scores, -np.inf)
        entry_points = self._descend(points, top_layer)
        for layer in range(top_layer, -1, -1):
            nearest, scores = self._walk(layer, points, entry_points, beam)
            entry_points = nearest[:, 0]
            candidates = np.hstack(
                [nearest, np.broadcast_to(nodes, pairwise_scores.shape)]
            )
            self._link(
                layer, nodes, candidates, np.hstack([scores, pairwise_scores]), beam
            )
            self._link_back(layer, nodes)

    def _link(
        self,
        layer: int,
        nodes: np.ndarray,
        candidates: np.ndarray,
        scores: np.ndarray,
        beam: int,
    ) -> None:
        """Select each node's neighbours from its top `beam` candidates.

        Candidates closer to an already selected neighbour than to the node are pruned, which keeps
        link directions diverse and connects clusters.
        """
        order = _top_k_indices(scores, beam)
        candidates, scores = (
            np.take_along_axis(a, order, 1) for a in (candidates, scores)
        )
        points = self.points[candidates]
        rows = np.arange(len(nodes))
        # |c - s| >= |c - node| for candidate c and selected neighbour s, using inner products.
        sq_norm_diff = (points**2).sum(axis=2) - (self.points[nodes] ** 2).sum(
            axis=1, keepdims=True
        )
        is_diverse = (
            points @ points.transpose(0, 2, 1)
            <= scores[:, None, :] + sq_norm_diff[:, :, None] / 2
        )
        eligible = scores > -np.inf
        for slot in range(self.layers[layer].shape[1]):
            best = eligible.argmax(axis=1)
            selected = np.where(eligible[rows, best], candidates[rows, best], nodes)
            self.layers[layer][nodes, slot] = selected
            eligible &= is_diverse[rows, best]
            eligible[rows, best] = False

    def _link_back(self, layer: int, nodes: np.ndarray) -> None:
        """Add the reverse of each new link, reselecting neighbours for nodes that overflow."""
        neighbours = self.layers[layer]
        width = neighbours.shape[1]
        sources = nodes.repeat(width)
        targets = neighbours[nodes].ravel()
        missing = (sources != targets) & (neighbours[targets] != sources[:, None]).all(
            axis=1
        )
        sources = sources[missing]
        targets = targets[missing]
        similarity = np.einsum("ij,ij->i", self.points[sources], self.points[targets])
        order = np.lexsort((-similarity, targets))
        unique_targets, starts, row = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        rank = np.arange(len(order)) - starts[row]
        reverse_links = unique_targets[:, None].repeat(width, axis=1)
        reverse_links[row[rank < width], rank[rank < width]] = sources[order][
            rank < width
        ]

        candidates = np.hstack([neighbours[unique_targets], reverse_links])
        occupied = candidates != unique_targets[:, None]
        packed = np.take_along_axis(
            candidates, np.argsort(~occupied, axis=1, kind="stable"), 1
        )
        neighbours[unique_targets] = packed[:, :width]
        overflow = np.flatnonzero(occupied.sum(axis=1) > width)
        batch_size = self._walks_at_once(2 * width)
        for batch in (
            overflow[start : start + batch_size]
            for start in range(0, len(overflow), batch_size)
        ):
            scores = self._scores(
                self.points[unique_targets[batch]], candidates[batch], occupied[batch]
            )
            self._link(
                layer, unique_targets[batch], candidates[batch], scores, 2 * width
            )


def _layer_sizes(num_nodes: int, links: int) -> list[int]:
    sizes = [num_nodes]
    while sizes[-1] >= 2 * links:
        sizes.append(sizes[-1] // links)
    return sizes


def _node_indices(num_nodes: int) -> np.ndarray:
    return np.arange(num_nodes, dtype=np.int32)[:, None]


def _unique_ring_link_mask(slots: np.ndarray) -> np.ndarray:
    """Return a mask that excludes earlier duplicates of each row's last slot (possibly a ring link)."""
    distinct = slots != slots[:, -1:]
    distinct[:, -1] = True
    return distinct


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's `k` highest scores, breaking ties by lowest index.

    The index overwrites the score's low bits, since sorting integers is much faster than argsort.
    """
    bits = scores.view(np.int64)
    index_mask = (1 << scores.shape[1].bit_length()) - 1
    descending_keys = ~(bits ^ ((bits >> 63) & np.iinfo(np.int64).max))
    return (
        np.sort(descending_keys & ~index_mask | np.arange(scores.shape[1]), axis=1)[
            :, :k
        ]
        & index_mask
    )
