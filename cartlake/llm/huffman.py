"""Huffman tree for hierarchical softmax, whose cost scales with vocabulary entropy, not size."""

import heapq
from dataclasses import dataclass

import numpy as np

from cartlake.llm.blocks import segment_offsets


@dataclass(frozen=True)
class HuffmanTree:
    """A Huffman tree stored as flattened token paths.

    The path of token t is ``turns[starts[t]:starts[t + 1]]``, with each edge encoded as
    ``2 * internal_node + side``. ``log_odds`` holds the log-odds of side 1 versus side 0 at each
    internal node, derived from the token counts.
    """

    starts: np.ndarray
    turns: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "HuffmanTree":
        """Build the tree from token counts. Requires at least two tokens, all counts positive."""
        n = len(counts)
        heap = [(count, token) for token, count in enumerate(counts.tolist())]
        heapq.heapify(heap)
        incoming_edges = np.full(2 * n - 1, -1, np.int32)
        odds = np.zeros(n - 1, np.float32)
        for node in range(n - 1):
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            incoming_edges[left], incoming_edges[right] = 2 * node, 2 * node + 1
            odds[node] = right_count / left_count
            heapq.heappush(heap, (left_count + right_count, n + node))
        tokens = [np.arange(n)]
        edges = [incoming_edges[:n]]
        while len(edges[-1]):
            parent_edges = incoming_edges[n + edges[-1] // 2]
            tokens.append(tokens[-1][parent_edges >= 0])
            edges.append(parent_edges[parent_edges >= 0])
        token_ids = np.concatenate(tokens)
        paths = np.concatenate(edges)[np.argsort(token_ids, kind="stable")]
        return cls(segment_offsets(np.bincount(token_ids)), paths, np.log(odds))

    @property
    def n_tokens(self) -> int:
        """The size of the vocabulary."""
        return len(self.starts) - 1

    def decisions(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the internal node and side (-1 or 1) for each index into ``turns``."""
        edges = self.turns[indices]
        return edges >> 1, (2 * (edges & 1) - 1).astype(np.float32)
