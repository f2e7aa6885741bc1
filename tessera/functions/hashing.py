"""MurmurHash3 (x86, 32-bit) of UTF-8 strings, vectorized with numpy.

``pyspark.ml.feature.HashingTF`` buckets a term by this hash (seed 42) of its
UTF-8 bytes, modulo the number of features.  Spark SQL's ``hash()`` treats the
trailing 1-3 bytes differently, so term-level tables that must agree with
``HashingTF`` use this helper inside an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# MurmurHash3 x86_32 constants.
_C1 = np.uint32(0xCC9E2D51)
_C2 = np.uint32(0x1B873593)
_N = np.uint32(0xE6546B64)
_F1 = np.uint32(0x85EBCA6B)
_F2 = np.uint32(0xC2B2AE35)

HASHING_SEED = 42


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _mix_k(k: np.ndarray) -> np.ndarray:
    k = k * _C1
    k = _rotl(k, 15)
    return k * _C2


def murmur3_32(terms: Iterable[str], seed: int = HASHING_SEED) -> np.ndarray:
    """Signed 32-bit hashes of ``terms`` (as Java's ``int``)."""
    encoded = [t.encode("utf-8") for t in terms]
    lengths = np.fromiter((len(b) for b in encoded), dtype=np.int64, count=len(encoded))
    offsets = np.zeros(len(encoded) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return murmur3_32_buffer(np.frombuffer(b"".join(encoded), dtype=np.uint8), offsets, seed)


def murmur3_32_buffer(data: np.ndarray, offsets: np.ndarray, seed: int = HASHING_SEED) -> np.ndarray:
    """Hashes of the byte strings ``data[offsets[i]:offsets[i + 1]]``, e.g. an Arrow string buffer."""
    n = len(offsets) - 1
    if n <= 0:
        return np.zeros(0, dtype=np.int32)
    starts = offsets[:-1].astype(np.int64)
    lengths = offsets[1:].astype(np.int64) - starts
    flat = np.concatenate([np.asarray(data, dtype=np.uint8), np.zeros(4, dtype=np.uint8)]).astype(np.uint32)
    blocks = lengths // 4
    h = np.full(n, np.uint32(seed & 0xFFFFFFFF), dtype=np.uint32)
    with np.errstate(over="ignore"):
        for j in range(int(blocks.max()) if n else 0):
            active = np.flatnonzero(blocks > j)
            at = starts[active] + 4 * j
            k = flat[at] | (flat[at + 1] << np.uint32(8)) | (flat[at + 2] << np.uint32(16)) | (flat[at + 3] << np.uint32(24))
            hv = h[active] ^ _mix_k(k)
            hv = _rotl(hv, 13)
            h[active] = hv * np.uint32(5) + _N
        tail = lengths - blocks * 4
        base = starts + blocks * 4
        k1 = np.zeros(n, dtype=np.uint32)
        for i in range(3):
            has = tail > i
            k1[has] ^= flat[base[has] + i] << np.uint32(8 * i)
        h ^= _mix_k(k1)
        h ^= lengths.astype(np.uint32)
        h ^= h >> np.uint32(16)
        h = h * _F1
        h ^= h >> np.uint32(13)
        h = h * _F2
        h ^= h >> np.uint32(16)
    return h.view(np.int32)


def term_buckets(terms: Iterable[str], num_features: int, seed: int = HASHING_SEED) -> np.ndarray:
    """Non-negative ``hash mod num_features``, the bucket ``HashingTF`` uses."""
    return np.mod(murmur3_32(terms, seed).astype(np.int64), num_features).astype(np.int32)


def buffer_buckets(data: np.ndarray, offsets: np.ndarray, num_features: int, seed: int = HASHING_SEED) -> np.ndarray:
    """``term_buckets`` for byte strings laid out as one buffer plus offsets."""
    return np.mod(murmur3_32_buffer(data, offsets, seed).astype(np.int64), num_features).astype(np.int32)
