"""Suffix arrays by two-stage sorting, with bucket scans done as array operations."""

from __future__ import annotations

import numpy as np


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one big-endian number; zeros follow the end."""
    keys = np.concatenate([text, np.zeros(64, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        keys = keys[:-size] << np.uint64(8 * size) | keys[size:]
    return keys


def sort_directly(suffixes: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """``suffixes`` ordered by their first ``depth`` bytes, refining only what is still tied."""
    suffixes = suffixes[np.argsort(keys[suffixes], kind="stable")]
    equal = keys[suffixes[1:]] == keys[suffixes[:-1]]
    for at in range(8, depth, 8):
        tied = np.append(equal, False) | np.append(False, equal)
        places = np.flatnonzero(tied)
        if not len(places):
            break
        group = np.cumsum(~np.append(False, equal))[places]
        members = suffixes[places]
        following = keys[np.minimum(members + at, len(keys) - 1)]
        order = np.lexsort((following, group))
        suffixes[places] = members[order]
        following, group = following[order], group[order]
        equal[places[1:] - 1] = (group[1:] == group[:-1]) & (following[1:] == following[:-1])
    return suffixes


def suffix_array(text: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes), in order of at least their first ``depth`` bytes.

    Stage one sorts the suffixes that are smaller than their successors.  Stage two scans
    the buckets of first bytes upwards: the predecessor of each scanned suffix, if larger
    than it, is next in the bucket of its own first byte.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    # A suffix compares with its successor as the first two unequal bytes do; the last one is larger.
    differs = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    smaller = np.append(text[:-1] < text[1:], False)
    smaller = np.repeat(smaller[differs], np.diff(differs, prepend=-1))
    direct = sort_directly(np.flatnonzero(smaller), keys, depth)
    bounds = np.searchsorted(text[direct], np.arange(257))

    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    result: list[np.ndarray] = []

    def scan(found: np.ndarray, current: int) -> np.ndarray:
        """File the larger predecessors of ``found``; returns those of the current bucket."""
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        values, starts = np.unique(first[order], return_index=True)
        own = np.zeros(0, np.int64)
        for value, part in zip(values.tolist(), np.split(before[order], starts[1:])):
            if value == current:
                own = part
            else:
                buckets[value].append(part)
        return own

    buckets[text[-1]].append(np.array([n - 1]))
    for value in range(256):
        found = np.concatenate(buckets[value]) if buckets[value] else np.zeros(0, np.int64)
        while len(found):
            result.append(found)
            found = scan(found, value)
        found = direct[bounds[value] : bounds[value + 1]]
        if len(found):
            result.append(found)
            scan(found, value)
    return np.concatenate(result)


def common_prefixes(suffixes: np.ndarray, keys: np.ndarray, limit: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it, counted up to ``limit``; 0 for the first."""
    shared = np.zeros(len(suffixes), np.int64)
    open_ = np.arange(1, len(suffixes))
    for at in range(0, limit, 8):
        a, b = suffixes[open_] + at, suffixes[open_ - 1] + at
        last = len(keys) - 1
        unequal = keys[np.minimum(a, last)] ^ keys[np.minimum(b, last)]
        alike = np.zeros(len(open_), np.int64)
        for bits in range(56, -8, -8):
            alike += unequal >> np.uint64(bits) == 0
        shared[open_] = np.minimum(at + alike, limit)
        open_ = open_[alike == 8]
    return shared
