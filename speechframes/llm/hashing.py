"""64-bit hashes of words and word shingles, for whole Arrow columns at once.

Words are separated by ASCII white space and compared with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256, dtype=np.uint64)
    codes[ord("A"):ord("Z") + 1] += np.uint64(32)
    space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
    return np.where(space, np.uint64(0), mix(codes + BASE)), space


VALUES, SPACE = _byte_values()
FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one array of bytes, and where each begins and the last ends; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as hashes, and the bounds of each text's words."""
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~SPACE[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    start[borders] = inside[borders]
    starts = np.flatnonzero(start)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(starts, append=len(data))
    powers = np.ones(int(lengths.max()), np.uint64)
    powers[1:] = BASE | np.uint64(1)
    powers = np.cumprod(powers, dtype=np.uint64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    sums = np.add.reduceat(VALUES[data[starts[0]:]] * powers[place], starts - starts[0])
    return mix(sums), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes. A text with fewer words is one shingle; without words, none."""
    words, bounds = word_hashes(column)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs += words[k:k + len(runs)] * FACTORS[k]
    runs = mix(runs)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            out.append(mix((words[a:b] * FACTORS[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
