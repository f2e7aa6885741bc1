"""Best-fit packing: fill training sequences from a histogram of piece lengths.

Packing is planned on the histogram alone, which has one entry per length however
large the corpus.  Patterns of two or three lengths that fill a sequence exactly are
enumerated, non-negative least squares fits how often each is repeated, the counts are
rounded down to what the histogram has, and what is left is packed best fit first.
The plan then deals every piece its place with two joins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.storage import written
from tessera.llm.tokenizing import END_ID, encoder, slices, tokenizer_json
from tessera.sources.tables import read_table

CAPACITY = 1024
STEPS = 1000                # of the least-squares solver
PIECES_PER_BLOCK = 500_000  # pieces that are numbered together


def token_pieces(docs: DataFrame, spec: str, capacity: int = CAPACITY, id_bytes: int = 4) -> DataFrame:
    """Encode (doc_id, text) and cut documents longer than ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned integers of ``id_bytes`` bytes, 4 or 2;
    2 halves what is stored and moved, and needs at most 65,536 ids).  Every document ends
    with id 2, so a null or empty text has one piece of one token.  Of a cut document
    only the first piece can be shorter than ``capacity``.
    """
    if id_bytes == 2 and Tokenizer.from_str(spec).get_vocab_size() > 1 << 16:
        raise ValueError("the tokenizer has more ids than fit in 2 bytes")
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec).encode
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text) + end
                n = len(ids) // 4
                if id_bytes != 4:
                    ids = np.frombuffer(ids, "<u4").astype(f"<u{id_bytes}").tobytes()
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc_id, piece, a, b - a, ids[id_bytes * a : id_bytes * b]))
            names = ["doc_id", "piece", "start", "length", "ids"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All patterns of two or three of ``lengths`` that sum to ``capacity``; pairs are padded with 0."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    there[0] = True  # the padding
    a, b = np.meshgrid(np.flatnonzero(there), lengths, indexing="ij")
    c = capacity - a - b
    fits = (a <= b) & (b <= c) & (c > 0)
    fits[fits] = there[c[fits]]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeats of the patterns whose use of each length is closest to the histogram.

    Least squares weighted by 1/count, solved by accelerated projected gradient steps.
    """
    weight = 1.0 / np.maximum(histogram, 1)
    weight[0] = 0.0
    members = np.bincount(patterns.ravel(), minlength=len(histogram))
    step = 1.0 / (3 * (weight * members).max())
    x = y = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(STEPS):
        use = np.bincount(patterns.ravel(), np.repeat(y, 3), minlength=len(histogram))
        slope = (weight * (use - histogram))[patterns].sum(axis=1)
        new = np.maximum(y - step * slope, 0)
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        y = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return x


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counts of equal lengths; returns (pattern, repeats)."""
    bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by free space
    bins[capacity] = [((), int(left.sum()))]
    for length in range(capacity, 0, -1):
        n = int(left[length])
        for free in range(length, capacity + 1):
            if not n:
                break
            each = free // length
            for _ in range(len(bins.get(free, ()))):
                if not n:
                    break
                pattern, repeats = bins[free].pop()
                full = min(repeats, n // each)
                rest = min(n - full * each, each) if full < repeats else 0
                for more, times in ((each, full), (rest, int(rest > 0)), (0, repeats - full - int(rest > 0))):
                    if times:
                        place = bins[free - more * length]
                        place.insert(0, (pattern + (length,) * more, times))
                n -= full * each + rest
    return [(p, r) for group in bins.values() for p, r in group if p]


def plan_sequences(histogram: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with their repeats that use up ``histogram`` (counts by length)."""
    left = histogram.astype(np.int64).copy()
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    lengths = np.flatnonzero(left)
    patterns = exact_patterns(lengths, capacity) if len(lengths) else np.zeros((0, 3), int)
    if len(patterns):
        repeats = fit_repeats(patterns, left.astype(float))
        for i in np.argsort(-repeats, kind="stable"):
            pattern = tuple(int(n) for n in patterns[i] if n)
            most = min(int(left[n]) // pattern.count(n) for n in pattern)
            if times := min(int(repeats[i] + 0.5), most):
                plan.append((pattern, times))
                np.subtract.at(left, list(pattern), times)
    return plan + best_fit(left, capacity)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``pieces`` needs (doc_id, piece, length) with a length from 1 to ``capacity``; its
    other columns are kept, and ones named like the added columns are replaced.  The
    pieces of a sequence follow each other without gaps from offset 0.  An empty table
    gives no rows.

    Only the histogram (one row per length) reaches the driver, and the plan that comes
    back is bounded by the number of patterns, not by the corpus.
    """
    spark = pieces.sparkSession
    pieces = written(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        histogram[length] = n

    runs, used, sequence = [], defaultdict(int), 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length in pattern:
            runs.append((length, used[length], repeats, sequence, offset))
            used[length] += repeats
            offset += length
        sequence += repeats
    runs = spark.createDataFrame(runs, "run_length bigint, first bigint, n bigint, first_sequence bigint, offset bigint")

    # Number the pieces of each length: within blocks, then by the blocks' totals.
    blocks = 32 + int(histogram.sum()) // PIECES_PER_BLOCK
    # The columns of a piece travel in one struct, where their names meet no others.
    blocked = pieces.select(
        F.struct("*").alias("row"), "doc_id", "piece", "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).alias("block")
    )
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocked.groupBy("length", "block").count().select(
        "length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece")
    ranked = blocked.withColumn("rank", F.row_number().over(within) - 1).join(totals, ["length", "block"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("earlier"))
    place = (F.col("length") == F.col("run_length")) & (F.col("rank") >= F.col("first")) & (
        F.col("rank") < F.col("first") + F.col("n")
    )
    return ranked.join(F.broadcast(runs), place).select(
        "row.*", (F.col("first_sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 1,024 tokens."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    pieces = token_pieces(docs, tokenizer_json("byte_bpe_50k.json", tokenizer_dir))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
