"""BK-trees over 64-bit fingerprints, built and searched level by level for many trees at once.

See Burkhard and Keller, "Some approaches to best-match file searching" (1973). A node's children
are keyed by their Hamming distance to it. By the triangle inequality, a query at distance ``d``
from a node has matches only under the edges ``d - radius`` to ``d + radius``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import bounded_slices, ranges, run_heads

BITS = 64

_EDGES_PER_NODE = BITS + 1
_MAX_FRONTIER = 1 << 17


class Forest(NamedTuple):
    """One BK-tree per key. Nodes are sorted by key, and a key's first node is its root.

    ``edges`` holds ``parent * 65 + distance`` in ascending order, and ``children`` holds the child
    node of each edge.
    """

    keys: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Build the forest by inserting each unsigned fingerprint into its key's tree."""
        order = np.lexsort((fingerprints, keys))
        keys = keys[order]
        fingerprints = fingerprints[order]
        edge_to = np.full(len(keys), -1)
        pending = np.flatnonzero(~run_heads(keys))
        parents = np.searchsorted(keys, keys[pending])
        while len(pending):
            distances = np.bitwise_count(fingerprints[pending] ^ fingerprints[parents])
            candidate_edges = parents * _EDGES_PER_NODE + distances
            edges, first_indices, inverse = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            edge_to[pending[first_indices]] = edges
            parents = pending[first_indices][inverse]
            pending, parents = pending[pending != parents], parents[pending != parents]
        children = np.argsort(edge_to)[np.count_nonzero(edge_to < 0) :]
        return cls(keys, fingerprints, edge_to[children], children)

    def search(
        self, keys: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all same-key (query, node) pairs within ``radius``, in batches of bounded size."""
        queries = np.flatnonzero(np.isin(keys, self.keys))
        nodes = self.keys.searchsorted(keys[queries])
        pending = []
        while True:
            diff_bits = fingerprints[queries] ^ self.fingerprints[nodes]
            distances = np.bitwise_count(diff_bits).astype(np.int64)
            yield queries[distances <= radius], nodes[distances <= radius]
            edge_base = nodes * _EDGES_PER_NODE
            starts = self.edges.searchsorted(
                edge_base + np.maximum(distances - radius, 0)
            )
            ends = self.edges.searchsorted(
                edge_base + np.minimum(distances + radius, BITS), "right"
            )
            pending += [
                (queries[batch], starts[batch], ends[batch] - starts[batch])
                for batch in bounded_slices(ends - starts, _MAX_FRONTIER)
            ]
            if not pending:
                return
            queries, starts, edge_counts = pending.pop()
            queries, nodes = (
                np.repeat(queries, edge_counts),
                self.children[ranges(starts, edge_counts)],
            )
