"""N-gram Jaccard join: near-duplicate documents by exact similarity of word shingles.

1. All documents count their shingles into a table of fixed size, which orders shingles
   from rare to common.
2. Two sets that are similar enough must share a shingle among the rarest few of each, their
   prefixes.  Documents with equal sets are one from here on.  Documents are joined on prefix
   shingles through the smallest document that has the shingle, its leader.
3. Documents of a group are compared.  Length, positional and suffix filters rule out most
   pairs, the others are verified on their whole sets, each pair in one group only.
   Documents that are already in one component aren't compared with each other.
4. The links give components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bytehash import BASE, mix, packed, unpacked, word_hashes
from tessera.llm.components import component_labels
from tessera.llm.similar_groups import FullSets, group_links, needed_overlap, screened
from tessera.llm.storage import written
from tessera.llm.tokenizing import slices
from tessera.sources.tables import read_table

COUNTERS = 1 << 21   # size of the table of shingle counts
SLICE = 500_000      # bytes of text hashed at once
COUNTER_PART = 1 << 16  # counters that are added up together
SMALL_GROUP = 64     # documents sharing a shingle that are filtered before their texts are fetched

WORD = np.ones(256, bool)  # bytes of words: all but ASCII white space
WORD[[32, 9, 10, 11, 12, 13]] = False


def join(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of word sequences with one more word each."""
    return mix(before * np.uint64(BASE) + word)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text with fewer
    words has its whole sequence as one shingle, one without words none.
    """
    words, limits = word_hashes(texts, WORD)
    shingles = words[: max(0, len(words) - size + 1)].copy()
    for k in range(1, size):
        shingles = join(shingles, words[k : k + len(shingles)])
    sets = []
    for a, b in zip(limits[:-1].tolist(), limits[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(shingles[a : b - size + 1]))
        else:
            short = np.array([b - a], np.uint64)[: b - a]
            for k in range(a, b):
                short = join(short, words[k : k + 1])
            sets.append(short)
    return sets


def set_hash(shingles: np.ndarray) -> list[int]:
    """Two hashes that tell sets apart."""
    weights = np.arange(1, 2 * len(shingles), 2, dtype=np.uint64)
    return [int(mix(shingles * weights).sum()) >> 1, int(mix(shingles + weights).sum()) >> 1]


def count_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents' shingles fall into each counter, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches, SLICE):
            for s in shingle_sets(batch["text"], size):
                np.add.at(counts, counter(s), 1)
        parts = [packed(c) for c in counts.reshape(-1, COUNTER_PART)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int64()), pa.array(parts)], names=["part", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(unpacked(c.as_py(), 8 * COUNTER_PART, "i8") for c in group["counts"])
        return pa.table({"part": group["part"][:1], "counts": pa.array([packed(total)])})

    schema = "part bigint, counts binary"
    totals = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema)
    table = np.zeros((COUNTERS // COUNTER_PART, COUNTER_PART), np.float32)  # only their order matters
    for part, counts in totals.collect():  # one row per part of the table
        table[part] = unpacked(bytes(counts), 8 * COUNTER_PART, "i8")
    return table.ravel()


def counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def rare_first(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return shingles[np.argsort(counts[counter(shingles)], kind="stable")]


def prefix_size(n: int, similarity: Fraction) -> int:
    """Shingles of which a similar set must share one: all but the needed overlap, plus one."""
    return n + (-similarity.numerator * n) // similarity.denominator + 1


def prefixes(docs: DataFrame, size: int, similarity: Fraction, counts: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (set size), its ``bins``, ``signature`` of the whole set and ``prefix`` of every document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            sets = shingle_sets(batch["text"], size)
            rare = [rare_first(s, counts)[: prefix_size(len(s), similarity)] if len(s) else s for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([suffix_bins(s).astype("u1").tobytes() for s in sets], pa.binary()),
                pa.array([set_hash(s) for s in sets], pa.list_(pa.int64())), pa.array([r.view(np.int64) for r in rare], pa.list_(pa.int64())),
            ], names=["doc_id", "n", "bins", "signature", "prefix"])

    schema = "doc_id bigint, n bigint, bins binary, signature array<bigint>, prefix array<bigint>"
    return docs.mapInArrow(cut, schema)


def suffix_bins(shingles: np.ndarray) -> np.ndarray:
    """Shingles per part of the hash space: sets can't share more than the smaller count of each part.

    The number of parts is a power of two that grows with the set, so that long unrelated sets differ enough.
    """
    parts = 1 << max(3, min(10, (len(shingles) // 16).bit_length()))
    return np.bincount((shingles & np.uint64(parts - 1)).astype(np.int64), minlength=parts)


def folded(bins: np.ndarray, parts: int) -> np.ndarray:
    """The counts for a smaller power of two of parts."""
    return bins.reshape(-1, parts).sum(axis=0, dtype=bins.dtype)


def fits_some(n: np.ndarray, bins: list[np.ndarray], similarity: Fraction) -> np.ndarray:
    """Which members of a group pass the length and suffix filters with some other member."""
    fits = np.zeros(len(n), bool)
    parts = np.array([len(b) for b in bins])
    for size in np.unique(parts):
        rows, columns = np.flatnonzero(parts == size), np.flatnonzero(parts >= size)
        counts = np.stack([folded(bins[c], size) for c in columns])
        # Counts are kept modulo 256; the shorter way round never exceeds their true difference.
        apart = counts[np.searchsorted(columns, rows)][:, None] - counts[None]
        apart = np.minimum(apart, -apart).sum(axis=2, dtype=np.int64)
        x, y = n[rows][:, None], n[columns][None]
        needed = needed_overlap(x, y, similarity)
        pairs = (apart <= x + y - 2 * needed) & (np.minimum(x, y) >= needed) & (rows[:, None] != columns[None])
        fits[rows] |= pairs.any(axis=1)
        fits[columns] |= pairs.any(axis=0)
    return fits


def with_possible_partner(joined: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """``doc_id`` and ``leader`` of the members of small groups that may be similar to some other member.

    Most small groups share a shingle by chance.  Members without a partner of fitting length go
    first; what is left is compared by the ``bins`` of ``sets``, once for groups with equal members.
    """
    up, down = similarity.numerator, similarity.denominator
    by_length = F.array_sort(F.collect_list(F.struct("n", "doc_id"))).alias("members")
    groups = joined.groupBy("token", "leader").agg(by_length).select("leader", F.filter("members", lambda m, i: (
        F.coalesce(F.get("members", i - 1)["n"] * down >= m["n"] * up, F.lit(False))
        | F.coalesce(F.get("members", i + 1)["n"] * up <= m["n"] * down, F.lit(False))
    )).alias("members")).where(F.size("members") > 1).distinct()
    groups = groups.select("leader", F.xxhash64("members").alias("part"), F.explode(F.col("members.doc_id")).alias("doc_id"))
    return screened(groups, sets.select("doc_id", "n", F.col("bins").alias("sketch")), lambda n, bins: fits_some(n, bins, similarity))


class Comparison(FullSets):
    """Exact similarity behind the length, positional and suffix filters."""

    def __init__(self, sets: list[np.ndarray], similarity: Fraction, counts: np.ndarray):
        super().__init__(sets, similarity)
        # Numbered from rare to common, so that sorted numbers are in the order of the prefixes.
        rank = np.empty(len(self.known), np.int64)
        rank[np.argsort(counts[counter(self.known)], kind="stable")] = np.arange(len(rank))
        self.sets = [np.sort(rank[s]) for s in self.sets]
        self.prefix = np.array([prefix_size(n, similarity) for n in self.sizes])
        self.last = np.array([s[p - 1] for s, p in zip(self.sets, self.prefix)])
        self.prefix_tokens = np.concatenate([s[:p] for s, p in zip(self.sets, self.prefix)])
        self.prefix_offsets = np.cumsum(self.prefix) - self.prefix
        self.bins = [suffix_bins(s) for s in sets]

    def most_shared(self, x: int, y: int) -> int:
        parts = min(len(self.bins[x]), len(self.bins[y]))
        return np.minimum(folded(self.bins[x], parts), folded(self.bins[y], parts)).sum()

    def similar(self, x: int, others: np.ndarray) -> np.ndarray:
        n, m = self.sizes[x], self.sizes[others]
        needed = needed_overlap(n, m, self.similarity)
        # Positional filter: what the prefixes share, plus all that can follow the earlier prefix end.
        self.mark[self.sets[x][: self.prefix[x]]] = True
        shared = np.add.reduceat(self.mark[self.prefix_tokens], self.prefix_offsets, dtype=np.int64)[others]
        self.mark[self.sets[x]] = False
        rest = np.where(self.last[x] < self.last[others], n - self.prefix[x], m - self.prefix[others])
        fits = (np.minimum(n, m) >= needed) & (shared > 0) & (shared + rest >= needed)
        # Suffix filter.
        fits[fits] = [self.most_shared(x, y) for y in others[fits]] >= needed[fits]
        return super().similar(x, others[fits])


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float | str = "0.8") -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    ``docs`` has (doc_id, text); rows that share a ``doc_id`` are taken as one document with
    any of their texts.  Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable over links.  Null texts and ones without words have no shingles and no links.
    """
    similarity = Fraction(str(similarity))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    counts = count_shingles(docs, size)
    sets = written(prefixes(docs, size, similarity, counts), "prefixes")
    distinct = written(sets.where("n > 0").groupBy("signature").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bins").alias("bins"),
        F.first("prefix").alias("prefix"),
    ), "distinct_sets")

    tokens = distinct.select("doc_id", "n", F.explode("prefix").alias("token"))
    shared = tokens.groupBy("token").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n_docs")).where("n_docs > 1")
    joined = written(tokens.join(shared, "token"), "joined")
    small = with_possible_partner(joined.where(F.col("n_docs") <= SMALL_GROUP), distinct, similarity)
    large = joined.where(F.col("n_docs") > SMALL_GROUP).select("doc_id", "leader")
    members = written(small.unionByName(large).distinct(), "members")

    def comparison(texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        return Comparison(shingle_sets(texts, size), similarity, counts).similar

    links = group_links(members, docs, comparison)
    labels = component_labels(links)
    classes = distinct.select("signature", F.col("doc_id").alias("node")).join(labels, "node", "left").select(
        "signature", F.coalesce("component", "node").alias("component")
    )
    return sets.join(classes, "signature", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), size=3, similarity="0.9")
