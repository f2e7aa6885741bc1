"""Benchmark decontamination: find benchmark passages in documents despite small edits.

By the q-gram lemma, a passage of n characters that occurs with at most k edits shares at
least n - q + 1 - kq character q-grams with the text, on diagonals at most k apart.  Shared
q-grams are counted in overlapping bands of diagonals; a band that meets the bound gives a
region, which a banded alignment confirms or rejects.  Passages too short for that are looked
for as they are, as whole words.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokenizing import slices
from tessera.sources.tables import read_table

Q = 10
EDIT_RATE = 0.07         # edits allowed per character of a passage
MIN_EDITED = 20          # characters from which a passage may have edits
BLOCK_CHARS = 2_000_000  # passages that are searched in one pass over the documents
SEGMENT = 1 << 15        # characters hashed at once, few enough for the processor cache
POSTINGS = 1 << 20       # shared q-grams counted at once
GAP = 0xFFFFFFFF         # stands between documents and matches nothing


def plain(text: str) -> str:
    """``text`` in lower case and with every white-space control as a space, character by character."""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters have longer lower-case forms
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for control in "\t\n\v\f\r":
        lower = lower.replace(control, " ")
    return lower


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram that starts at each character, built by doubling."""
    base, size = np.uint64(0x9E3779B97F4A7C15), 1
    part, whole, done = codes.astype(np.uint64), None, 0
    while size <= Q:
        if Q & size:
            power = np.uint64(pow(int(base), size, 2**64))
            whole = part if whole is None else whole[: len(part) - done] * power + part[done:]
            done += size
        part = part[:-size] * np.uint64(pow(int(base), size, 2**64)) + part[size:]
        size *= 2
    whole = whole[: max(0, len(codes) - Q + 1)]
    return (whole ^ whole >> np.uint64(29)) * base


class Passages:
    """An index of the q-grams of some passages, and an automaton of the short ones."""

    def __init__(self, ids: tuple[int, ...], texts: tuple[str, ...]):
        named = [(i, plain(t)) for i, t in zip(ids, texts)]
        self.short = ahocorasick.Automaton()
        for i, t in named:
            if len(t) < MIN_EDITED:
                self.short.add_word(t, [*self.short.get(t, []), (i, len(t))])
        self.short.make_automaton()
        named = [(i, t) for i, t in named if len(t) >= MIN_EDITED]
        self.ids, self.codes = [i for i, _ in named], [code_points(t) for _, t in named]
        n = np.array([len(c) for c in self.codes], int)
        self.longest = int(n.max(initial=0))
        self.edits = np.minimum((n * EDIT_RATE).astype(int), (n - Q) // Q)
        self.needed = n - Q + 1 - self.edits * Q
        grams = [gram_hashes(c) for c in self.codes] or [np.zeros(0, np.uint64)]
        item = np.repeat(np.arange(len(n)), n - Q + 1)
        place = np.concatenate([np.arange(len(g)) for g in grams])
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        self.item, self.place = item[order], place[order]
        self.hashes, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.shift = np.uint64(64 - max(16, math.ceil(math.log2(32 * len(hashes) + 1))))
        self.seen = np.zeros(1 << int(64 - self.shift), bool)  # rules most characters out at once
        self.seen[self.hashes >> self.shift] = True

    def matches(self, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Shared q-grams in bounded portions: where the next portion begins, text position, passage, position there."""
        for at in range(0, max(0, len(codes) - Q + 1), SEGMENT):
            hashes = gram_hashes(codes[at : at + SEGMENT + Q - 1])
            where = np.flatnonzero(self.seen[hashes >> self.shift])
            entry = np.minimum(np.searchsorted(self.hashes, hashes[where]), len(self.hashes) - 1)
            same = self.hashes[entry] == hashes[where]
            where, entry = where[same] + at, entry[same]
            portion = np.cumsum(self.count[entry]) // POSTINGS
            for w, e in zip(*[np.split(x, np.flatnonzero(np.diff(portion)) + 1) for x in (where, entry)]):
                if len(w):
                    times = self.count[e]
                    posting = np.repeat(self.first[e] - np.cumsum(times) + times, times) + np.arange(times.sum())
                    yield int(w[-1]), np.repeat(w, times), self.item[posting], self.place[posting]

    def bands(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and bands of diagonals that share enough q-grams.

        Bands are two widths wide and begin every width, so k + 1 neighbouring diagonals lie within one.
        """
        far = 1 << 40  # above any band's number
        open_keys, open_counts, enough = np.zeros(0, int), np.zeros(0, int), [np.zeros(0, int)]

        def close(closed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            enough.append(open_keys[closed & (open_counts >= self.needed[open_keys // far])])
            return open_keys[~closed], open_counts[~closed]

        for at, position, item, place in self.matches(codes):
            key = item * far + (position - place + self.longest) // (self.edits[item] + 1) + 1
            keys, local = np.unique(np.concatenate([key, key - 1]), return_inverse=True)
            # Each place of a passage counts once, however often its q-gram is repeated nearby.
            local = np.unique(local * self.longest + np.concatenate([place, place])) // self.longest
            open_keys, local_open = np.unique(np.concatenate([open_keys, keys]), return_inverse=True)
            open_counts = np.bincount(local_open, np.concatenate([open_counts, np.bincount(local)])).astype(int)
            item, band = np.divmod(open_keys, far)
            open_keys, open_counts = close((band + 2) * (self.edits[item] + 1) < at)
        close(np.ones(len(open_keys), bool))
        item, band = np.divmod(np.sort(np.concatenate(enough)), far)
        return item, band - 1

    def regions(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(passage, start, end) of the text that neighbouring bands with enough q-grams cover."""
        item, band = self.bands(codes)
        cuts = np.flatnonzero((np.diff(item) != 0) | (np.diff(band) > 1)) + 1
        for first, last in zip(np.append(0, cuts), np.append(cuts, len(item)) - 1) if len(item) else []:
            i, w = int(item[first]), int(self.edits[item[first]]) + 1
            start, end = int(band[first]) * w - self.longest, int(band[last]) * w - self.longest
            yield i, max(0, start - w), end + 3 * w + len(self.codes[i])


def align(passage: np.ndarray, region: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn ``passage`` into a part of ``region``, for each place where that part may end.

    Row by row over the passage, on the diagonals that the region leaves room for.  There are
    none if the region is shorter than the passage by more than ``most``.
    """
    width = max(0, len(region) - len(passage) + 2 * most + 1)
    padded = np.concatenate([np.full(most, GAP, np.uint32), region, np.full(len(passage) + width, GAP, np.uint32)])
    steps = np.arange(width)
    # costs[d]: edits of the passage so far against text that ends before diagonal d's next character
    costs = np.zeros(width, np.int64)
    for i, c in enumerate(passage if width else []):
        kept = costs + (padded[i : i + width] != c)
        dropped = np.append(costs[1:], len(passage)) + 1
        costs = np.minimum(kept, dropped)
        costs = np.minimum.accumulate(costs - steps) + steps
    ends = steps + len(passage) - most
    inside = (ends > 0) & (ends <= len(region))
    return ends[inside], costs[inside]


def occurrences(passage: np.ndarray, region: np.ndarray, most: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, edits) of the places in ``region`` with at most ``most`` edits; of overlapping ones the best."""
    ends, costs = align(passage, region, most)
    ends, costs = ends[costs <= most], costs[costs <= most]
    at = 0
    while at < len(ends):
        near = int(np.searchsorted(ends, ends[at] + len(passage)))
        best = at + int(costs[at:near].argmin())
        end = int(ends[best])
        lengths, back = align(passage[::-1], region[max(0, end - len(passage) - most) : end][::-1], most)
        yield end - int(lengths[back.argmin()]), end, int(costs[best])
        at = int(np.searchsorted(ends, end + len(passage) - most))


@functools.lru_cache(maxsize=2)
def passages(ids: tuple[int, ...], texts: tuple[str, ...]) -> Passages:
    return Passages(ids, texts)


def whole_words(index: Passages, text: str) -> Iterator[tuple[int, int, int]]:
    """(passage id, start, end) of the short passages that stand in ``text`` between other than letters and digits."""
    for last, ids in index.short.iter(text) if len(index.short) else []:
        for i, start in [(i, last + 1 - n) for i, n in ids]:
            if not text[max(0, start - 1) : start].isalnum() and not text[last + 1 : last + 2].isalnum():
                yield i, start, last + 1


def search(index: Passages, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
    """(text, passage id, start, end, edits) of every passage found; overlapping finds of one passage count once."""
    texts = [plain(t or "") for t in texts]
    short = [(doc, *found, 0) for doc, t in enumerate(texts) for found in whole_words(index, t)]
    gap = np.full(int(index.edits.max(initial=0)) + 1, GAP, np.uint32)
    parts = [part for t in texts for part in (code_points(t), gap)]
    codes = np.concatenate(parts)
    starts = np.cumsum([0] + [len(p) for p in parts])[:-1:2]
    found = []
    for i, a, b in index.regions(codes):
        for start, end, edits in occurrences(index.codes[i], codes[a:b], int(index.edits[i])):
            doc = int(np.searchsorted(starts, a + start, "right")) - 1
            found.append((doc, i, a + start - int(starts[doc]), a + end - int(starts[doc]), edits))
    kept: list[tuple[int, int, int, int, int]] = []
    for f in sorted(found):
        last = kept[-1] if kept else None
        if last and last[:2] == f[:2] and f[2] < last[3]:
            kept[-1] = min(last, f, key=lambda x: x[4])
        else:
            kept.append(f)
    return short + [(doc, index.ids[i], start, end, edits) for doc, i, start, end, edits in kept]


def passage_blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, ...], tuple[str, ...]]]:
    """The benchmark in blocks of bounded size, each sent to the executors for one pass."""
    usable = benchmark.select(F.col("item_id").cast("long"), "text").where(F.trim("text") != "")
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_CHARS)
    for b in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        if rows:
            yield tuple(r[0] for r in rows), tuple(r[1] for r in rows)


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in (doc_id, text): ``doc_id``, ``item_id``, ``start``, ``end``, ``edits``.

    Positions are characters of the document, end exclusive.  Case and the kind of white
    space don't count as edits.  Passages under ``MIN_EDITED`` characters must stand there
    unchanged, as whole words.  Null and empty texts hold no passage; null and empty passages
    are ignored.  Repeated rows are reported repeatedly.
    """
    schema = "doc_id bigint, item_id bigint, start int, end int, edits int"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, texts in passage_blocks(benchmark):
        def find(batches: Iterator[pa.RecordBatch], ids=ids, texts=texts) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                hits = search(passages(ids, texts), batch["text"].to_pylist())
                columns = list(zip(*hits)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()),
                    *[pa.array(c, pa.int32()) for c in columns[2:]],
                ], names=["doc_id", "item_id", "start", "end", "edits"])

        found = found.unionByName(docs.mapInArrow(find, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``text`` holds a benchmark passage; all columns stay."""
    for ids, texts in passage_blocks(benchmark):
        def clean(batches: Iterator[pa.RecordBatch], ids=ids, texts=texts) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[hit[0] for hit in search(passages(ids, texts), batch["text"].to_pylist())]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage in every document."""
    return find_passages(
        read_table(spark, tables_dir, "documents", ["doc_id", "text"]), read_table(spark, tables_dir, "benchmark")
    )
