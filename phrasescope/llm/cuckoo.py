"""A cuckoo filter over 64-bit keys, with batch operations in numpy."""

from __future__ import annotations

import numpy as np

from phrasescope.llm.textscan import mix

SLOTS = 4


class CuckooFilter:
    """Approximate set with deletion: never misses a key it holds, and reports about 1 in 8,000 others.

    The table has a power of two buckets with four 16-bit fingerprints each; a key may sit in two buckets."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def build(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter sized for these distinct keys."""
        buckets = 1 << max(1, int(len(keys) / (0.85 * SLOTS))).bit_length()
        while True:
            made = cls(np.zeros((buckets, SLOTS), dtype=np.uint16))
            if made._place(keys):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _other(self, bucket: np.ndarray, print_: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(print_.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        print_ = np.maximum(keys >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        bucket = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return print_, bucket, self._other(bucket, print_)

    def _place(self, keys: np.ndarray) -> bool:
        print_, bucket, _ = self._locate(keys)
        draw = np.random.default_rng(len(keys))
        for _ in range(500):
            if not len(print_):
                return True
            _, first = np.unique(bucket, return_index=True)  # one key a bucket and step
            rest = np.ones(len(print_), dtype=bool)
            rest[first] = False
            b, p = bucket[first], print_[first]
            free = self.table[b] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), draw.integers(0, SLOTS, len(b)))
            thrown = self.table[b, slot]
            self.table[b, slot] = p
            out = thrown != 0
            print_ = np.concatenate([print_[rest], thrown[out]])
            bucket = np.concatenate([bucket[rest], self._other(b[out], thrown[out])])
        return False

    def contains(self, keys: np.ndarray) -> np.ndarray:
        print_, one, two = self._locate(keys)
        return ((self.table[one] == print_[:, None]) | (self.table[two] == print_[:, None])).any(axis=1)

    def delete(self, keys: np.ndarray) -> np.ndarray:
        """Remove one fingerprint for each key found; returns which were found. Only delete keys that were inserted."""
        found = np.zeros(len(keys), dtype=bool)
        for i, (print_, one, two) in enumerate(zip(*self._locate(keys))):
            for bucket in (one, two):
                slots = np.flatnonzero(self.table[bucket] == print_)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    found[i] = True
                    break
        return found
