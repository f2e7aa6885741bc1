"""Ranked lexical search: the documents that best match each of many queries, by integer BM25.

1. One pass over the documents counts the terms that any query has.
2. Queries are taken in tiles, each with a compact vocabulary of its own.  A tile's term weights
   (queries x terms) are multiplied with the terms' impacts on a tile of documents (terms x
   documents) as dense matrices.  Both hold integers in float64, and a vocabulary tile is narrow
   enough for all sums to stay below 2**53, so that the products are exact.
3. Every task keeps the best documents of each query, ties by ``doc_id``; their ranks are taken over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.bytehash import word_hashes
from tessera.llm.storage import written
from tessera.llm.tokenizing import slices
from tessera.sources.tables import read_table

BLOCK_CHARS = 2_000_000  # query text that is searched in one pass over the documents
SLICE = 500_000          # bytes of text whose terms are counted at once
QUERY_TILE = 256
TERM_TILE = 4096         # weights are under 2**17 and impacts at most 10**6, so sums stay below 2**49
DOCUMENT_TILE = 1024

TERM = np.zeros(256, bool)  # bytes of terms: ASCII digits and letters, and everything beyond ASCII
TERM[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """(item_id, text) in blocks of bounded size."""
    queries = queries.select(F.col("item_id").cast("long"), "text").where("text is not null")
    blocks = math.ceil((queries.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    for b in range(blocks):
        yield queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats), and the document's ``terms`` of the vocabulary with their ``counts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            hashes, limits = word_hashes(batch["text"], TERM)
            entry = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(limits))
            known = vocabulary[entry] == hashes
            pairs, counts = np.unique(doc[known] * len(vocabulary) + entry[known], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(vocabulary)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.diff(limits)),
                pa.ListArray.from_arrays(offsets, pa.array(pairs % len(vocabulary), pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
            ], names=["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


class QueryTile:
    """Some queries, the terms they use, and the best documents seen for each."""

    def __init__(self, first: int, terms: list[np.ndarray], weights: np.ndarray, k: int):
        self.first, self.k = first, k
        self.terms = np.unique(np.concatenate(terms))
        self.weights = np.zeros((len(terms), len(self.terms)))
        for row, own in zip(self.weights, terms):
            row[np.searchsorted(self.terms, own)] = weights[own]
        self.column = np.full(len(weights), -1)
        self.column[self.terms] = np.arange(len(self.terms))
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in terms]  # doc_id, score
        self.least = np.ones(len(terms), np.int64)

    def add(self, ids: np.ndarray, doc: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Score a tile of documents, given the impact of each of their terms."""
        column = self.column[terms]
        scores = np.zeros((len(self.best), len(ids)), np.int64)
        for at in range(0, len(self.terms), TERM_TILE):
            tile = (column >= at) & (column < at + TERM_TILE)
            dense = np.zeros((min(TERM_TILE, len(self.terms) - at), len(ids)))
            dense[column[tile] - at, doc[tile]] = impacts[tile]
            scores += (self.weights[:, at : at + TERM_TILE] @ dense).astype(np.int64)
        good = scores >= self.least[:, None]  # equal scores too: their ids decide
        for q in np.flatnonzero(good.any(axis=1)):
            all_ids = np.concatenate([self.best[q][0], ids[good[q]]])
            all_scores = np.concatenate([self.best[q][1], scores[q, good[q]]])
            order = np.lexsort((all_ids, -all_scores))[: self.k]
            self.best[q] = all_ids[order], all_scores[order]
            if len(order) == self.k:
                self.least[q] = all_scores[order[-1]]


def best_per_task(counted: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``query`` (its number), ``doc_id`` and ``score`` of the best ``k`` documents of every task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [QueryTile(q, queries[q : q + QUERY_TILE], weights, k) for q in range(0, len(queries), QUERY_TILE)]
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENT_TILE):
                part = batch.slice(at, DOCUMENT_TILE)
                terms, counts = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                doc = np.repeat(np.arange(part.num_rows), part["terms"].value_lengths().to_numpy())
                length = 50 + 50 * part["n"].to_numpy() * n_docs // n_terms  # percent of the mean, damped by half
                impacts = 10**9 * counts // (1000 * counts + 20 * length[doc])
                for tile in tiles:
                    tile.add(part["doc_id"].to_numpy(), doc, terms, impacts)
        for tile in tiles:
            sizes = [len(ids) for ids, _ in tile.best]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.arange(len(sizes)) + tile.first, sizes), pa.int64()),
                *[pa.array(np.concatenate([b[c] for b in tile.best]), pa.int64()) for c in (0, 1)],
            ], names=["query", "doc_id", "score"])

    return counted.mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has (doc_id, text), ``queries`` has (item_id, text).  Terms are runs of letters,
    digits and characters beyond ASCII, with only A-Z lower-cased.  A query's terms count once
    each, rare ones more.  Only scores above 0 are ranked, equal ones by ``doc_id``.  Null and
    empty texts have no terms; a repeated query row is ranked again.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ranked = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in query_blocks(queries):
        hashes, limits = word_hashes(pa.array([text for _, text in block], pa.string()), TERM)
        vocabulary, terms = np.unique(hashes, return_inverse=True)
        if not len(vocabulary):
            continue
        counted = written(term_counts(docs, vocabulary), "term_counts")
        n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        found = np.zeros(len(vocabulary), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per query term
            found[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in found.tolist()])
        own = [np.unique(t) for t in np.split(terms, limits[1:-1])]
        best = best_per_task(counted, own, weights, n_docs, n_terms, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        names = docs.sparkSession.createDataFrame([(i, row[0]) for i, row in enumerate(block)], "query bigint, item_id bigint")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = ranked.unionByName(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return ranked


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that best match each benchmark item."""
    return rank_documents(
        read_table(spark, tables_dir, "documents", ["doc_id", "text"]), read_table(spark, tables_dir, "benchmark")
    )
