"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger)."""

from __future__ import annotations

from array import array
from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHash:
    """A static mapping with exactly one slot per key and at most two hashes per lookup.

    The first hash selects a bucket. A multi-key bucket stores the seed of a second hash that maps its
    keys to distinct slots; a single-key bucket stores the bitwise complement of that key's slot.
    """

    def __init__(self, mapping: Mapping[bytes, int]):
        size = self._size = max(len(mapping), 1)
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for key in mapping:
            buckets[xxh3_64_intdigest(key) % size].append(key)
        self._seeds = array("q", [0]) * size
        self.keys: list[bytes | None] = [None] * size
        free_slots = (slot for slot in range(size) if self.keys[slot] is None)
        # Large buckets are the hardest to place, so place them first, while most slots are free.
        for bucket_index, keys in sorted(
            enumerate(buckets), key=lambda entry: -len(entry[1])
        ):
            if len(keys) == 1:
                slot = next(free_slots)
                self._seeds[bucket_index], self.keys[slot] = ~slot, keys[0]
            elif keys:
                self._seeds[bucket_index] = self._place(keys)
        self._values = [mapping.get(key) for key in self.keys]

    def _place(self, keys: list[bytes]) -> int:
        for seed in count(1):
            key_by_slot = {
                xxh3_64_intdigest(key, seed) % self._size: key for key in keys
            }
            if len(key_by_slot) == len(keys) and all(
                self.keys[slot] is None for slot in key_by_slot
            ):
                for slot, key in key_by_slot.items():
                    self.keys[slot] = key
                return seed

    def get(self, key: bytes) -> int | None:
        seed = self._seeds[xxh3_64_intdigest(key) % self._size]
        slot = ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self._size
        return self._values[slot] if self.keys[slot] == key else None
