"""Elias-Fano sequences and an n-gram trie on top of them, in numpy arrays that can be memory-mapped."""

from __future__ import annotations

import os

import numpy as np

BLOCK = 8  # words of the upper part that share a directory entry
_BYTE_ONES = np.array([bin(i).count("1") for i in range(256)], dtype=np.int64)


def _select(words: np.ndarray, directory: np.ndarray, rank: np.ndarray, flip: bool) -> np.ndarray:
    """Position of the rank-th set bit (clear bit with flip) for each rank."""
    block = np.searchsorted(directory, rank, side="right") - 1
    left, at = rank - directory[block], block * BLOCK
    full = np.uint64(0xFFFFFFFFFFFFFFFF if flip else 0)
    for _ in range(BLOCK - 1):
        ones = np.bitwise_count(words[np.minimum(at, len(words) - 1)] ^ full).astype(np.int64)
        step = left >= ones
        left, at = left - ones * step, at + step
        if not step.any():
            break
    word, out = words[at] ^ full, at * 64
    for _ in range(7):
        ones = _BYTE_ONES[(word & np.uint64(255)).astype(np.int64)]
        step = left >= ones
        left, out = left - ones * step, out + 8 * step
        word = np.where(step, word >> np.uint64(8), word)
    for _ in range(8):
        bit = (word & np.uint64(1)).astype(np.int64)
        done = (left == 0) & (bit == 1)
        left, out = left - bit * ~done, out + ~done
        word = np.where(done, word, word >> np.uint64(1))
    return out


class EliasFano:
    """A sorted sequence of distinct or equal integers: lower bits packed, upper bits as a unary bitmap."""

    PARTS = ("shape", "lower", "upper", "ones", "zeros")

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts
        self.size, self.bits, self.top = (int(x) for x in parts["shape"])

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        size, most = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (most // max(size, 1)).bit_length() - 1)
        high = (values >> np.uint64(bits)).astype(np.int64)
        flags = np.zeros(((most >> bits) + size + 1) // (64 * BLOCK) * 64 * BLOCK + 64 * BLOCK, dtype=np.uint8)
        flags[high + np.arange(size)] = 1
        upper = np.packbits(flags, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(upper).astype(np.int64).reshape(-1, BLOCK).sum(axis=1)
        lower = np.zeros(size * bits // 64 + 2, dtype=np.uint64)
        place, low = np.arange(size, dtype=np.uint64) * np.uint64(bits), values & np.uint64((1 << bits) - 1)
        word, shift = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
        np.bitwise_or.at(lower, word, low << shift)
        np.bitwise_or.at(lower, word + 1, low >> np.uint64(1) >> (np.uint64(63) - shift))
        starts = np.concatenate([[0], np.cumsum(ones)[:-1]])
        return cls({"shape": np.array([size, bits, most >> bits]), "lower": lower, "upper": upper, "ones": starts,
                    "zeros": np.arange(len(ones)) * 64 * BLOCK - starts})

    def _low(self, index: np.ndarray) -> np.ndarray:
        place = index.astype(np.uint64) * np.uint64(self.bits)
        word, shift = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
        lower = self.parts["lower"]
        value = lower[word] >> shift | lower[word + 1] << np.uint64(1) << (np.uint64(63) - shift)
        return value & np.uint64((1 << self.bits) - 1)

    def get(self, index: np.ndarray) -> np.ndarray:
        high = _select(self.parts["upper"], self.parts["ones"], index, False) - index
        return high << self.bits | self._low(index).astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Where each value stands, or -1: the upper bits name a short run, whose lower bits are searched."""
        out = np.full(len(values), -1, dtype=np.int64)
        high = values >> self.bits
        inside = np.flatnonzero((values >= 0) & (high <= self.top) & (self.size > 0))
        high, low = high[inside], values[inside].astype(np.uint64) & np.uint64((1 << self.bits) - 1)

        def zeros(rank: np.ndarray) -> np.ndarray:
            return _select(self.parts["upper"], self.parts["zeros"], rank, True)

        a = np.where(high > 0, zeros(np.maximum(high - 1, 0)) - high + 1, 0)
        end = zeros(high) - high
        b = end.copy()
        while (a < b).any():
            middle = np.minimum((a + b) // 2, self.size - 1)
            less = (self._low(middle) < low) & (a < b)
            a, b = np.where(less, middle + 1, a), np.where(less | (a >= b), b, middle)
        hit = a < end
        hit[hit] = self._low(a[hit]) == low[hit]
        out[inside[hit]] = a[hit]
        return out


def quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of one byte and the 256 values they stand for: the means of equally filled bins."""
    if not len(values):
        return np.zeros(0, dtype=np.uint8), np.zeros(256)
    edges = np.quantile(values, np.linspace(0, 1, 257)[1:-1])
    codes = np.searchsorted(edges, values, side="right")
    count = np.bincount(codes, minlength=256)
    return codes.astype(np.uint8), np.bincount(codes, weights=values, minlength=256) / np.maximum(count, 1)


def save(folder: str, arrays: dict[str, np.ndarray]) -> None:
    for name, array in arrays.items():
        np.save(os.path.join(folder, name), array)


def load(folder: str) -> dict[str, np.ndarray]:
    return {f[:-4]: np.load(os.path.join(folder, f), mmap_mode="r") for f in sorted(os.listdir(folder))}
