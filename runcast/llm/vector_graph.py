"""Batched approximate nearest-neighbour search on a flat proximity graph of one shard's unit vectors.

Construction follows Subramanya et al., "DiskANN", 2019: search for each vector from the medoid, apply robust pruning
to the visited nodes, and add edges in both directions. Vectors are inserted in batches of doubling size
(Manohar et al., "ParlayANN", 2024).

Neighbour lists are padded with a sentinel index equal to the number of vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from runcast.llm.arrays import concat_aranges, lengths_to_offsets

_PAIR_BATCH_SIZE = 1 << 12
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphSettings:
    """Graph parameters: ``degree`` is the maximum out-degree and ``beam`` is the search beam width.

    A candidate is pruned if it is ``alpha`` times closer to a selected neighbour than to the node itself. Range
    search expands every node within ``slack`` times the query angle.
    """

    degree: int = 12
    beam: int = 12
    alpha: float = 1.2
    slack: float = 1.5


class FlatGraph:
    """Directed proximity graph over unit vectors, initially with no edges."""

    def __init__(self, vectors: np.ndarray, settings: GraphSettings) -> None:
        self.size, self.shape = len(vectors), settings
        self.medoid = int((vectors @ vectors.sum(axis=0)).argmax())
        self.neighbours = np.full((self.size, settings.degree), self.size)
        self._vectors = np.concatenate(
            [vectors, np.zeros_like(vectors[:1])], dtype=np.float32
        )

    def insert_all(self) -> None:
        """Insert all vectors in input order, which should be independent of their position in the vector space."""
        order = np.append(self.medoid, np.delete(np.arange(self.size), self.medoid))
        seed_nodes = order[: 2 * self.shape.degree]
        self._choose_neighbours(seed_nodes, np.tile(seed_nodes, (len(seed_nodes), 1)))
        n_inserted = len(seed_nodes)
        while len(
            batch := order[n_inserted : n_inserted + min(n_inserted, _QUERY_BATCH_SIZE)]
        ):
            self._choose_neighbours(batch, self.greedy_search(self._vectors[batch]))
            row, slot = np.nonzero(self.neighbours[batch] < self.size)
            self.offer_edges(self.neighbours[batch[row], slot], batch[row])
            n_inserted += len(batch)

    def offer_edges(self, sources: np.ndarray, targets: np.ndarray) -> None:
        """Reselect each source's neighbours from its current neighbours and its candidate targets."""
        order = np.argsort(sources, kind="stable")
        sources, targets = sources[order], targets[order]
        batch_ids, slot = np.divmod(
            concat_aranges(np.unique(sources, return_counts=True)[1]), self.shape.degree
        )
        for batch_id in range(batch_ids.max(initial=-1) + 1):
            in_batch = batch_ids == batch_id
            nodes, row = np.unique(sources[in_batch], return_inverse=True)
            candidates = np.full((len(nodes), self.shape.degree), self.size)
            candidates[row, slot[in_batch]] = targets[in_batch]
            self._choose_neighbours(
                nodes, np.hstack([self.neighbours[nodes], candidates])
            )

    def greedy_search(self, queries: np.ndarray) -> np.ndarray:
        """Run a beam search from the medoid and return a padded list of the nodes expanded for each query."""
        seen = np.zeros((len(queries), self.size + 1), bool)
        seen[:, self.size] = True
        active = np.arange(len(queries))
        candidates = np.full((len(queries), 1), self.medoid)
        frontier = candidates[:, :0]
        scores = np.zeros((len(queries), 0), np.float32)
        path = []
        while len(active):
            already_seen = seen[active[:, None], candidates]
            seen[active[:, None], candidates] = True
            cosines = (self._vectors[candidates] @ queries[active, :, None])[:, :, 0]
            scores = np.hstack([scores, np.where(already_seen, -np.inf, cosines)])
            frontier = np.hstack(
                [frontier, np.where(already_seen, self.size, candidates)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argsort(-scores, axis=1)[:, : self.shape.beam],
            )
            scores, frontier = scores[top_k], frontier[top_k]

            unfinished = (frontier < self.size).any(axis=1)
            active = active[unfinished]
            scores = scores[unfinished]
            frontier = frontier[unfinished]
            next_idx = np.arange(len(active)), (frontier < self.size).argmax(axis=1)
            path.append(np.full(len(queries), self.size))
            path[-1][active] = frontier[next_idx]
            candidates = self.neighbours[frontier[next_idx]]
            frontier[next_idx] = self.size
        return np.column_stack(path)

    def range_search(
        self,
        queries: np.ndarray,
        angle: float,
        sources: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return a boolean matrix of the vectors found within ``slack * angle`` of each query.

        In-range greedy search results are expanded along the given edges, in both directions, until no new matches
        are found. The number of results is therefore unbounded.
        """
        tails = np.append(sources, targets)
        heads = np.append(targets, sources)
        heads = heads[np.argsort(tails)]
        degrees = np.bincount(tails, minlength=self.size)
        offsets = lengths_to_offsets(degrees)
        min_cosine = np.cos(min(angle * self.shape.slack, np.pi)) - 1e-4
        matches = np.zeros((len(queries), self.size), bool)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE].astype(np.float32)
            visited, discovered = np.zeros((2, len(batch), self.size + 1), bool)
            visited[:, self.size] = True
            np.put_along_axis(discovered, self.greedy_search(batch), True, axis=1)
            while len((pairs := np.nonzero(discovered > visited))[0]):
                visited |= discovered
                query, node = np.compress(
                    paired_dot_products(batch, self._vectors, *pairs) >= min_cosine,
                    pairs,
                    axis=1,
                )
                matches[start + query, node] = True
                neighbours = heads[
                    np.repeat(offsets[node], degrees[node])
                    + concat_aranges(degrees[node])
                ]
                discovered[np.repeat(query, degrees[node]), neighbours] = True
        return matches

    def _choose_neighbours(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Apply robust pruning: select the nearest candidate, prune those better reached through it, and repeat."""
        vectors = self._vectors[candidates]
        rows = np.arange(len(nodes))
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        distances = 1 - (vectors @ self._vectors[nodes, :, None])[:, :, 0]
        prune_thresholds = self.shape.alpha**2 * (
            1 - vectors @ vectors.transpose(0, 2, 1)
        )
        distances[(candidates == self.size) | (candidates == nodes[:, None])] = np.inf
        for slot in range(self.shape.degree):
            nearest = distances.argmin(axis=1)
            selected = np.where(
                distances[rows, nearest] < np.inf, candidates[rows, nearest], self.size
            )
            self.neighbours[nodes, slot] = selected
            distances[
                (prune_thresholds[rows, nearest] <= distances)
                | (candidates == selected[:, None])
            ] = np.inf


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the dot product of ``left[left_rows[i]]`` and ``right[right_rows[i]]`` for each ``i``."""
    batches = (
        slice(start, start + _PAIR_BATCH_SIZE)
        for start in range(0, len(left_rows), _PAIR_BATCH_SIZE)
    )
    return np.concatenate(
        [
            [],
            *(
                np.einsum("ij,ij->i", left[left_rows[batch]], right[right_rows[batch]])
                for batch in batches
            ),
        ]
    )


def label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node in its connected component, given edges ``(a[i], b[i])``."""
    root = np.arange(size)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    return root
