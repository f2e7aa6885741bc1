"""Hashes of byte ranges, taken for a whole batch of texts at once."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column, one text after another, and where each begins; nulls are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


@functools.lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(29)


class RangeHashes:
    """Polynomial hashes of any byte range of ``data``, each from two running sums."""

    def __init__(self, data: np.ndarray):
        self.size = 1 << max(16, len(data).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, self.size)[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * powers(INVERSE, self.size)[starts])


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_hashes(texts: pa.Array, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts, A-Z lower-cased, and where the words of each text begin.

    Words are the longest runs of the bytes for which ``in_word`` is true.
    """
    data, offsets = text_bytes(texts)
    word = np.append(in_word[data], False)
    before = np.append(False, word[:-1])
    before[offsets] = False
    starts = np.flatnonzero(word & ~before)
    after = word.copy()
    after[offsets] = False
    ends = np.flatnonzero(word[:-1] & ~after[1:]) + 1
    return RangeHashes(LOWER[data]).of(starts, ends), np.searchsorted(starts, offsets)


def packed(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values).tobytes(), "zstd", asbytes=True) if len(values) else b""


def unpacked(data: bytes, n_bytes: int, kind: str = "u1") -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n_bytes, "zstd", asbytes=True) if n_bytes else b"", kind)
