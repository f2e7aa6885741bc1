"""MinHash near-duplicates: groups of documents whose shingle sets look alike under many random hashes.

1. Each document keeps the smallest value that each of ``BANDS * ROWS`` universal hash functions
   takes on its shingles.  Two documents agree on one of them with the probability of their
   Jaccard similarity.
2. The minima are cut into bands.  Documents that agree on a whole band become candidates.
3. Candidates whose minima agree too rarely are dropped, the others are confirmed on their full sets.
4. Confirmed links give components, by alternating large and small stars.

At a similarity of 0.85 the bands miss one pair in four million.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bytehash import mix
from tessera.llm.components import component_labels
from tessera.llm.ngram_join import SLICE, set_hash, shingle_sets
from tessera.llm.similar_groups import FullSets, group_links, needed_overlap, screened
from tessera.llm.storage import written
from tessera.llm.tokenizing import slices
from tessera.sources.tables import read_table

BANDS, ROWS = 32, 6
SMALL_GROUP = 64  # candidates of one leader that are compared by their minima before their texts are fetched
DEVIATIONS = 5    # standard deviations by which the minima may fall short of the similarity
SEED = 20


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest value of every hash function on each set, one row per set; no set may be empty.

    A function maps a 32-bit shingle x to the upper half of a * x + b modulo 2**64, which is universal.
    """
    a, b = np.random.default_rng(SEED).integers(0, 2**64, (2, BANDS * ROWS), np.uint64)
    shingles = np.concatenate(sets) >> np.uint64(32)
    offsets = np.cumsum([0] + [len(s) for s in sets[:-1]])
    lows = [np.minimum.reduceat(shingles * x + y, offsets) for x, y in zip(a | np.uint64(1), b)]
    return np.stack(lows, axis=1) >> np.uint64(32)


def band_keys(lows: np.ndarray) -> np.ndarray:
    """A hash of each band of each row of minima."""
    bands = lows.reshape(len(lows), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
    return keys


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, set size ``n``, ``set_hash``, the last byte of each minimum as ``sketch``, and ``bands``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            sets = shingle_sets(batch["text"], size)
            full = [s for s in sets if len(s)]
            lows = minima(full) if full else np.zeros((0, BANDS * ROWS), np.uint64)
            sketches, keys = iter(lows.astype("u1")), iter(band_keys(lows).view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_hash(s) for s in sets], pa.list_(pa.int64())),
                pa.array([next(sketches).tobytes() if len(s) else b"" for s in sets], pa.binary()),
                pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "n", "set_hash", "sketch", "bands"])

    return docs.mapInArrow(sketch, "doc_id bigint, n bigint, set_hash array<bigint>, sketch binary, bands array<bigint>")


def alike(n: np.ndarray, sketches: list[np.ndarray], similarity: Fraction) -> np.ndarray:
    """Which members of a group have minima that agree often enough with those of some other member."""
    lows, s = np.stack(sketches), float(similarity)
    least = BANDS * ROWS * s - DEVIATIONS * math.sqrt(BANDS * ROWS * s * (1 - s))
    pairs = (lows[:, None] == lows[None]).sum(axis=2) >= least
    pairs &= np.minimum(n[:, None], n[None]) >= needed_overlap(n[:, None], n[None], similarity)
    np.fill_diagonal(pairs, False)
    return pairs.any(axis=1)


def minhash_duplicates(docs: DataFrame, size: int = 5, similarity: float | str = "0.8") -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``similarity`` between shingle sets.

    ``docs`` has (doc_id, text); each text needs a ``doc_id`` of its own, exact repeats of a row
    count as one document.  Returns ``doc_id``, ``n_shingles``, ``component_id``, the smallest
    ``doc_id`` reachable over links, and ``kept``, true for that document itself.  Null texts and
    ones without words have no shingles and no links.
    """
    similarity = Fraction(str(similarity))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = written(signatures(docs, size), "signatures")
    distinct = written(sets.where("n > 0").groupBy("set_hash").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n", "sketch", "bands")]
    ), "distinct_sets")

    keys = distinct.select("doc_id", F.explode("bands").alias("band"))
    buckets = written(keys.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1"), "buckets")
    members = written(keys.join(buckets, "band").select("doc_id", "leader").distinct(), "bucket_members")
    sizes = written(members.groupBy("leader").agg(F.count("*").alias("n_docs")), "bucket_sizes")
    members = members.join(sizes, "leader")
    small = members.where(F.col("n_docs") <= SMALL_GROUP).select("doc_id", "leader", F.lit(0).alias("part"))
    small = screened(small, distinct.select("doc_id", "n", "sketch"), lambda n, sketches: alike(n, sketches, similarity))
    large = members.where(F.col("n_docs") > SMALL_GROUP).select("doc_id", "leader")

    def comparison(texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        return FullSets(shingle_sets(texts, size), similarity).similar

    labels = component_labels(group_links(written(small.unionByName(large), "members"), docs, comparison))
    classes = distinct.select("set_hash", F.col("doc_id").alias("node")).join(labels, "node", "left").select(
        "set_hash", F.coalesce("component", "node").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return sets.join(written(classes, "classes"), "set_hash", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def minhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles, and which document of each is kept."""
    return minhash_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), size=3, similarity="0.85")
