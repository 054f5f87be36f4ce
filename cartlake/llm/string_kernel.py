"""Gap-weighted subsequence kernel for words (Lodhi et al. 2002).

Similarity is based on the character subsequences that two words share, contiguous or not. Each
skipped character multiplies a subsequence's weight by ``decay``. Subsequences with more than
``max_skips`` skips are pruned (Seewald and Kleedorfer 2007), so the cost is linear in word
length. Subsequences are identified by their hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cartlake.llm.blocks import (
    code_points,
    split_into_blocks,
    segment_offsets,
    segment_ids,
    segment_positions,
    reduce_segments,
)

_MULTIPLIER = np.uint32(0x9E3779B1)
# Small enough for a block's arrays to fit in the CPU cache.
_BLOCK_BYTES = 1 << 14


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of the given ``lengths``. Word boundaries count as characters."""

    lengths: tuple[int, ...] = (4, 5)
    max_skips: int = 2
    decay: float = 0.85
    hash_bits: int = 22

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, hash and weight of each subsequence occurrence."""
        characters, sizes = code_points(words)
        word_ids = segment_ids(sizes)
        scales = _length_norm_factors(sizes)
        occurrences = [
            (word_ids[: len(in_bounds)][in_bounds], hashes[in_bounds], weight)
            for hashes, in_bounds, weight in self._subsequences(characters, sizes)
        ]
        return (
            np.concatenate([ids for ids, _, _ in occurrences]),
            np.concatenate([hashes for _, hashes, _ in occurrences]),
            np.concatenate([weight * scales[ids] for ids, _, weight in occurrences]),
        )

    def weigh(self, words: pa.Array, table: np.ndarray) -> np.ndarray:
        """Return the inner product of each word's features with a hash-indexed weight table."""
        results = [np.zeros(0)]
        for block in split_into_blocks(words, _BLOCK_BYTES):
            characters, sizes = code_points(block)
            sums = np.zeros(len(characters), table.dtype)
            for hashes, in_bounds, weight in self._subsequences(characters, sizes):
                starts = np.flatnonzero(in_bounds)
                sums[starts] += weight * table.take(hashes[starts])
            results.append(
                reduce_segments(np.add, sums.astype(float), sizes)
                * _length_norm_factors(sizes)
            )
        return np.concatenate(results)

    def _subsequences(
        self, characters: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each skip pattern's hashes by start position, within-word mask and weight."""
        remaining_chars = np.repeat(sizes, sizes) - segment_positions(sizes)
        stack = [(characters * _MULTIPLIER, 1, 0)]
        while stack:
            hashes, length, skips = stack.pop()
            if length in self.lengths:
                in_bounds = remaining_chars[: len(hashes)] >= length + skips
                yield hashes >> (32 - self.hash_bits), in_bounds, self.decay**skips
            if length < max(self.lengths):
                mixed = hashes ^ hashes >> 15
                for total_skips in range(skips, self.max_skips + 1):
                    next_chars = characters[length + total_skips :]
                    extended_hashes = (
                        mixed[: len(next_chars)] ^ next_chars
                    ) * _MULTIPLIER
                    stack.append((extended_hashes, length + 1, total_skips))


class Landmarks:
    """Fixed landmark words, indexed by subsequence, used to compute kernel features of any word."""

    def __init__(self, kernel: SubsequenceKernel, words: pa.Array):
        self.kernel, self.words = kernel, words
        word_ids, hashes, weights = kernel.features(words)
        order = np.argsort(hashes, kind="stable")
        self._owners = word_ids[order]
        self._hashes = hashes[order]
        self._weights = weights[order]
        hash_counts = np.bincount(hashes, minlength=1 << kernel.hash_bits)
        self._starts = segment_offsets(hash_counts).astype(np.int32)

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix between ``words`` and the landmarks."""
        n_landmarks = len(self.words)
        rows = [np.zeros((0, n_landmarks), np.float32)]
        for block in split_into_blocks(words, _BLOCK_BYTES):
            word_ids, hashes, weights = self.kernel.features(block)
            starts = self._starts[hashes]
            match_counts = self._starts[hashes + 1] - starts
            positions = np.repeat(starts, match_counts) + segment_positions(
                match_counts
            )
            flat_indices = (
                np.repeat(word_ids, match_counts) * n_landmarks
                + self._owners[positions]
            )
            products = np.repeat(weights, match_counts) * self._weights[positions]
            sums = np.bincount(flat_indices, products, len(block) * n_landmarks)
            rows.append(sums.reshape(len(block), n_landmarks).astype(np.float32))
        return np.concatenate(rows)

    def whitening(self) -> np.ndarray:
        """Return the Nyström projection from ``similarities`` to kernel feature vectors."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.words).astype(float)
        )
        above_cutoff = eigenvalues > 1e-5 * eigenvalues.max(initial=0)
        return (
            eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
        ).astype(np.float32)

    def combine(self, coefficients: np.ndarray) -> np.ndarray:
        """Build a table that lets ``weigh`` compute ``similarities @ coefficients`` in one pass."""
        weights = self._weights * coefficients[self._owners]
        return np.bincount(self._hashes, weights, 1 << self.kernel.hash_bits).astype(
            np.float32
        )


def _length_norm_factors(sizes: np.ndarray) -> np.ndarray:
    """Return length normalization factors, since longer words have more subsequences."""
    return 1 / np.sqrt(sizes)
