"""Token files: ids of all documents in document order, coded in 64-bit words.

Simple-8b coding: the top four bits of a word select how many ids share its other 60
bits and how wide each is.  Values of 60 bits or more are escaped into a list beside the
words.  A file row is a block of whole documents.  Each document starts at a word of its
own, whose offset the block lists, so that a reader can decode one document or, with
vector operations, the whole block.

Spark writes and reads the files, as Parquet with one row per block, so they can lie in
any store that Spark reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import NO_ID
from tessera.llm.tokenizing import END_ID, encoder, slices, tokenizer_json
from tessera.session import fresh_path
from tessera.sources.tables import read_table

# (ids per word, bits per id) of selectors 1 to 14; selector 0 marks an escape.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
PER_WORD = np.array([1] + [n for n, _ in LAYOUTS])
BLOCK_SCHEMA = (
    "file_no int, block int, ids_before bigint, n_ids bigint, doc_ids binary, lengths binary,"
    " offsets binary, words binary, escapes binary"
)


def encode_ids(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code the concatenated ids of documents; returns words, word offset of each document, escapes."""
    values = values.astype(np.uint64)
    n, room = len(values), int(PER_WORD.max())
    narrowest = np.ones(n, np.uint8)  # the fullest layout that is wide enough for each id
    for _, bits in LAYOUTS:
        narrowest += values >= np.uint64(1 << bits)
    # With room after each document, no word looks at the ids of the next one.
    place = np.arange(n) + np.repeat(room * np.arange(len(lengths)), lengths)
    widest = np.zeros(n + room * len(lengths), np.uint8)
    widest[place] = narrowest
    selectors, reach = np.zeros(len(widest), np.uint8), 1
    for s in range(len(LAYOUTS), 0, -1):  # the fullest layout that fits is set last
        more = LAYOUTS[s - 1][0] - reach  # at most doubles the reach
        widest, reach = np.maximum(widest[: len(widest) - more], widest[more:]), reach + more
        selectors[: len(widest)][widest <= s] = s
    selector = selectors[place]
    taken = np.minimum(PER_WORD[selector], np.repeat(np.cumsum(lengths), lengths) - np.arange(n))
    jumps, at, starts = taken.tolist(), 0, []
    while at < n:
        starts.append(at)
        at += jumps[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen[chosen > 0]):
        count, bits = LAYOUTS[s - 1]
        rows = np.flatnonzero(chosen == s)
        for k in range(count):
            inside = taken[starts[rows]] > k
            words[rows[inside]] |= values[starts[rows[inside]] + k] << np.uint64(k * bits)
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(starts, np.cumsum(lengths) - lengths), values[starts[escaped]]


def decode_ids(words: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The concatenated ids that ``encode_ids`` coded."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    # A document's last word may be partly filled: its place follows from the lengths.
    before = np.cumsum(PER_WORD[selector]) - PER_WORD[selector]
    n_words = np.diff(np.append(offsets, len(words)))
    doc_start = np.repeat(np.cumsum(lengths) - lengths, n_words)
    start = doc_start + before - np.repeat(before[offsets], n_words)
    end = np.repeat(np.cumsum(lengths), n_words)
    values = np.zeros(int(lengths.sum()), np.uint64)
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        if s == 0:
            values[start[rows]] = escapes[words[rows].astype(np.int64)]
            continue
        count, bits = LAYOUTS[s - 1]
        for k in range(count):
            inside = rows[start[rows] + k < end[rows]]
            values[start[inside] + k] = words[inside] >> np.uint64(k * bits) & np.uint64((1 << bits) - 1)
    return values


def write_token_files(docs: DataFrame, spec: str, path: str) -> None:
    """Encode (doc_id, text) and write the ids to ``path`` in ascending ``doc_id`` order.

    Every document ends with id 2; a null or empty text is that id alone.  Repeated
    rows are written repeatedly, in any order.  ``file_no`` follows the order of documents.
    """
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file_no, before = encoder(spec).encode, TaskContext.get().partitionId(), 0
        end = np.array([END_ID], "<u4").tobytes()
        for block, batch in enumerate(slices(batches)):
            ids = [encode(t) + end for t in batch["text"].to_pylist()]
            lengths = np.array([len(i) // 4 for i in ids], np.int64)
            words, offsets, escapes = encode_ids(np.frombuffer(b"".join(ids), "<u4"), lengths)
            row = {
                "file_no": file_no, "block": block, "ids_before": before, "n_ids": int(lengths.sum()),
                "doc_ids": np.array(batch["doc_id"].to_pylist(), "<i8").tobytes(),
                "lengths": lengths.astype("<i8").tobytes(), "offsets": offsets.astype("<i8").tobytes(),
                "words": words.astype("<u8").tobytes(), "escapes": escapes.astype("<u8").tobytes(),
            }
            before += row["n_ids"]
            yield pa.RecordBatch.from_pylist([row], BLOCK_ARROW)

    ordered = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(code, BLOCK_SCHEMA).write.parquet(path)


BLOCK_ARROW = pa.schema([
    ("file_no", pa.int32()), ("block", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()),
    *[(name, pa.binary()) for name in ("doc_ids", "lengths", "offsets", "words", "escapes")],
])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    Rows written without a ``doc_id`` come first and have none here either.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per file, so the running total over files is short however long the corpus.
    files = blocks.groupBy("file_no").agg(F.sum("n_ids").alias("n_file"))
    earlier = F.sum("n_file").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file_no", F.coalesce(earlier, F.lit(0)).alias("files_before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths, doc_ids, offsets = (np.frombuffer(row[c], "<i8") for c in ("lengths", "doc_ids", "offsets"))
                words, escapes = (np.frombuffer(row[c], "<u8") for c in ("words", "escapes"))
                ids = decode_ids(words, offsets, lengths, escapes).astype("<u4")
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids), pa.array(row["files_before"] + row["ids_before"] + ends - lengths),
                    pa.array(lengths), pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, lengths)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    decoded = blocks.join(files, "file_no").mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return decoded.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files of all documents, read them back and digest each document's ids."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    path = fresh_path(spark, "llm", "token_files")
    write_token_files(docs, tokenizer_json("word_bpe_49k.json", tokenizer_dir), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
