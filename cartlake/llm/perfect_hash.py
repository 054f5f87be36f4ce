"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho, Dietzfelbinger 2009)."""

from collections.abc import Collection
from itertools import count

from xxhash import xxh3_64_intdigest


class MinimalPerfectHash:
    """Map n distinct keys to unique slots from 0 to n - 1. Unknown keys map to arbitrary slots."""

    def __init__(self, keys: Collection[bytes]):
        self._size = size = len(keys)
        buckets = [[] for _ in range(size)]
        for key in keys:
            buckets[xxh3_64_intdigest(key) % size].append(key)
        # Store a collision-free seed per bucket, or the slot's bitwise complement for a single key.
        self._displacements = [0] * size
        free_slots = set(range(size))
        for index, bucket in sorted(enumerate(buckets), key=lambda item: -len(item[1])):
            if len(bucket) > 1:
                self._displacements[index] = self._claim_slots(bucket, free_slots)
            elif bucket:
                self._displacements[index] = ~free_slots.pop()

    def slot(self, key: bytes) -> int:
        """Return the slot for ``key``, computing at most two hashes."""
        seed = self._displacements[xxh3_64_intdigest(key) % self._size]
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self._size

    def _claim_slots(self, bucket: list[bytes], free_slots: set[int]) -> int:
        for seed in count(1):
            slots = {xxh3_64_intdigest(key, seed) % self._size for key in bucket}
            if len(slots) == len(bucket) and slots <= free_slots:
                free_slots -= slots
                return seed
