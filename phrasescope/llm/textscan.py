"""Vectorised scanning of whole texts inside Arrow batches.

Texts are handled as UTF-8 bytes. Word and line separators are ASCII, so byte
positions are enough to find them in any language. A slice always holds whole
texts: it grows with a long text and is never cut inside one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; small enough that the work arrays stay in the CPU cache.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, text bounds, bytes) for runs of whole texts; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and for each text the index of its first word (one more entry at the end).

    gaps tells which bytes stand between words."""
    inside = ~gaps[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def line_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    r"""Starts and ends of the lines (split at \n; an empty text has one empty line), and each text's first line."""
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, bounds)
    first = before + np.arange(len(bounds))
    starts, ends = np.empty(first[-1], dtype=np.int64), np.empty(first[-1], dtype=np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(before))
    starts[np.arange(len(breaks)) + owner + 1] = breaks + 1
    starts[first[:-1]] = bounds[:-1]
    ends[np.arange(len(breaks)) + owner] = breaks
    ends[first[1:] - 1] = bounds[1:]
    return starts, ends, first


def sum_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit value; one to one."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=8)
def byte_codes(seed: int, fold_case: bool = False) -> np.ndarray:
    """A random 64-bit code for each byte; with fold_case, A-Z get the codes of a-z."""
    codes = np.random.default_rng(seed).integers(1, 1 << 64, 256, dtype=np.uint64)
    return codes[LOWER] if fold_case else codes


@lru_cache(maxsize=2)
def _multipliers(length: int) -> np.ndarray:
    """A random multiplier for each place in a span."""
    return mix(np.arange(1, length + 1, dtype=np.uint64) * _STEP)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans that are in order and don't overlap.

    The sum of each byte's code times the multiplier of its place. Unlike powers of one base, unrelated multipliers leave
    no patterned texts that always collide."""
    out = np.zeros(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = int(np.searchsorted(starts, starts[i] + SLICE_BYTES))
        sizes = ends[i:j] - starts[i:j]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        longest = int(sizes.max())
        place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
        own = codes[data[place + np.repeat(starts[i:j], sizes)]]
        own *= _multipliers(4096 if longest <= 4096 else 1 << longest.bit_length())[place]
        total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(own)])
        out[i:j] = total[bounds[1:]] - total[bounds[:-1]]
        i = j
    return mix(out)


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words that lies within one text, and the index of each run's first word."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    value = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        value = value * _STEP + words[k:k + count]
    text_end = np.repeat(first[1:], np.diff(first))[:count]
    at = np.flatnonzero(np.arange(count) + size <= text_end)
    return mix(value[at]), at
