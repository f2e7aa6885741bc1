"""Removal of byte strings that an earlier document already has, found with suffix arrays.

Every 50-byte string has an anchor: the smallest hash among its 20-byte parts.  Equal strings
have equal anchors, and neighbouring strings mostly share one, so texts fall into short
segments that each hold the strings of one anchor.

1. Texts are stored in packs.  Each pack sends its distinct anchors to hash buckets, which
   tell it those that other packs have too.
2. Segments with such an anchor meet in hash buckets.  A suffix array of a bucket's segments
   puts equal strings side by side, and adjacent common prefixes of 50 bytes give the
   smallest document of each string.
3. Each pack removes what its documents share with smaller ones.

Equal segments of a pack travel once, so a passage that a third of all documents share adds
a few segments per pack, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bytehash import RangeHashes, packed, text_bytes, unpacked
from tessera.llm.storage import NO_ID, written
from tessera.llm.suffix_array import common_prefixes, eight_bytes, suffix_array
from tessera.llm.tokenizing import slices
from tessera.sources.tables import read_table

LENGTH = 50                   # bytes of a string that counts as repeated
PART = 20                     # bytes of the parts that anchors are chosen from
ANCHOR_BUCKET = 64_000_000    # bytes of text whose anchors meet in one bucket
SEGMENT_BUCKET = 3_000_000    # bytes of segments that one suffix array covers
NO_DOCUMENT = 2**63 - 1
PACK = "pack bigint, doc_ids binary, offsets binary, n_bytes bigint, data binary"


def store_packs(docs: DataFrame) -> DataFrame:
    """(doc_id, text) as rows of a few megabytes of text each."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for k, batch in enumerate(slices(batches, 2_000_000)):
            data, offsets = text_bytes(batch["text"])
            doc_ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([
                pa.array([first + k]), pa.array([doc_ids.tobytes()]), pa.array([offsets.tobytes()]),
                pa.array([len(data)], pa.int64()), pa.array([packed(data)], pa.binary()),
            ], names=["pack", "doc_ids", "offsets", "n_bytes", "data"])

    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    return written(docs.mapInArrow(pack, PACK), "packs")


class Segments:
    """The segments of a pack: anchor, first string, number of strings, document and content."""

    def __init__(self, row: dict):
        self.doc_ids, self.offsets = np.frombuffer(row["doc_ids"], "i8"), np.frombuffer(row["offsets"], "i8")
        self.data = unpacked(row["data"], row["n_bytes"])
        n = len(self.data) - LENGTH + 1
        hashes = RangeHashes(self.data)
        if n <= 0:
            self.anchor = self.content = np.zeros(0, np.uint64)
            self.start = self.count = self.doc = np.zeros(0, np.int64)
            return
        at = np.arange(n + LENGTH - PART)
        least, size = hashes.of(at, at + PART), 1
        window = LENGTH - PART + 1
        while 2 * size <= window:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[: n], least[window - size : window - size + n])
        doc = np.repeat(np.arange(len(self.doc_ids)), np.diff(self.offsets))[:n]
        whole = self.offsets[doc + 1] - np.arange(n) >= LENGTH
        start = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])))
        count = np.diff(np.append(start, n))
        pieces = -(-count // LENGTH)  # long runs of one anchor are cut
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(start, pieces) + LENGTH * piece
        count = np.minimum(np.repeat(count, pieces) - LENGTH * piece, LENGTH)
        keep = whole[start]
        self.start, self.count = start[keep], count[keep]
        self.anchor, self.doc = least[self.start], self.doc_ids[doc[self.start]]
        self.content = hashes.of(self.start, self.start + self.count + LENGTH - 1)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each distinct content: one segment; for all segments their content; smallest documents."""
        _, one, content = np.unique(self.content, return_index=True, return_inverse=True)
        smallest = np.full(len(one), NO_DOCUMENT)
        np.minimum.at(smallest, content, self.doc)
        return one, content, smallest

    def shared_here(self) -> np.ndarray:
        """Anchors that at least two documents of the pack have."""
        order = np.lexsort((self.doc, self.anchor))
        anchor, doc = self.anchor[order], self.doc[order]
        return np.unique(anchor[1:][(anchor[1:] == anchor[:-1]) & (doc[1:] != doc[:-1])])


def buckets_of(anchors: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Bucket and places of the anchors that belong to it."""
    bucket = (anchors % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    values, starts = np.unique(bucket[order], return_index=True)
    return zip(values.tolist(), np.split(order, starts[1:])) if len(order) else iter(())


def shared_anchors(packs: DataFrame, buckets: int) -> DataFrame:
    """(pack, anchors): anchors of each pack that other packs have too."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchors = np.unique(Segments(row).anchor)
                parts = [  # ascending, so their differences take less space
                    (b, row["pack"], len(places), packed(np.diff(anchors[places], prepend=np.uint64(0))))
                    for b, places in buckets_of(anchors, buckets)
                ]
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([
                    pa.array(c, t) for c, t in zip(list(zip(*parts)) or [[]] * 4, types)
                ], names=["bucket", "pack", "n", "anchors"])

    def compare(group: pa.Table) -> pa.Table:
        sent = [
            np.cumsum(unpacked(steps, 8 * n, "u8"), dtype=np.uint64)
            for steps, n in zip(group["anchors"].to_pylist(), group["n"].to_pylist())
        ]
        _, which, times = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        common = np.split(times[which] > 1, np.cumsum([len(a) for a in sent])[:-1])
        shared = [a[c].tobytes() for a, c in zip(sent, common)]
        return pa.table({"pack": group["pack"], "anchors": pa.array(shared, pa.binary())})

    sent = packs.mapInArrow(send, "bucket bigint, pack bigint, n bigint, anchors binary")
    return sent.groupBy("bucket").applyInArrow(compare, "pack bigint, anchors binary")


def smallest_documents(group: pa.Table) -> pa.Table:
    """Per string of a bucket's segments, the smallest document that has it.

    Answers (pack, contents, counts, smallest) with the segments that some smaller document
    outside their pack shares a string with.
    """
    rows = group.to_pylist()
    text = np.concatenate([unpacked(r["data"], r["n_bytes"]) for r in rows])
    contents, counts, documents = (
        np.concatenate([np.frombuffer(r[c], kind) for r in rows])
        for c, kind in (("contents", "u8"), ("counts", "i8"), ("documents", "i8"))
    )
    # Segments that several packs sent are sorted once, for the smallest of their documents.
    _, one, which = np.unique(contents, return_index=True, return_inverse=True)
    least_document = np.full(len(one), NO_DOCUMENT)
    np.minimum.at(least_document, which, documents)
    lengths = counts + LENGTH - 1
    begin = (np.cumsum(lengths) - lengths)[one]
    own_counts, own_lengths = counts[one], lengths[one]
    place = np.arange(own_lengths.sum()) - np.repeat(np.cumsum(own_lengths) - own_lengths, own_lengths)
    text = text[np.repeat(begin, own_lengths) + place]
    is_start = place < np.repeat(own_counts, own_lengths)
    document = np.repeat(least_document, own_lengths)

    keys = eight_bytes(text)
    order = suffix_array(text, keys, LENGTH)
    order = order[is_start[order]]
    firsts = np.flatnonzero(common_prefixes(order, keys, LENGTH) < LENGTH)
    least = np.minimum.reduceat(document[order], firsts)
    smallest = np.empty(len(text), np.int64)
    smallest[order] = np.repeat(least, np.diff(np.append(firsts, len(order))))
    smallest = smallest[is_start]

    # Back to the segments as they were sent.
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    smallest = smallest[np.repeat((np.cumsum(own_counts) - own_counts)[which], counts) + step]
    firsts = np.cumsum(counts) - counts
    news = np.minimum.reduceat(smallest, firsts) < documents
    told = np.repeat(news, counts)
    answers, segment, string = [], 0, 0
    for r in rows:
        contents = np.frombuffer(r["contents"], "u8")
        own = slice(segment, segment + len(contents))
        strings = slice(string, string + int(counts[own].sum()))
        answers.append((
            r["pack"], contents[news[own]].tobytes(), counts[own][news[own]].tobytes(),
            packed(smallest[strings][told[strings]]),
        ))
        segment, string = own.stop, strings.stop
    return pa.table([pa.array(c, t) for c, t in zip(zip(*answers), (pa.int64(), *[pa.binary()] * 3))],
                    names=["pack", "contents", "counts", "smallest"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte under a 50-byte string that also starts in a document with a smaller ``doc_id``.

    ``docs`` has (doc_id, text), read as UTF-8.  Returns ``doc_id``, ``n_bytes``, ``kept`` (the bytes
    that are left) and ``removed``, the maximal removed runs as (start, end).  Strings are judged on the
    input and never span documents.  Null texts count as empty; rows that share a ``doc_id`` don't
    remove each other's bytes.  A row without a ``doc_id`` counts as before all others.
    """
    packs = store_packs(docs)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = packs.agg(F.sum("n_bytes")).first()[0] or 0
    anchors = shared_anchors(packs, max(partitions, total // ANCHOR_BUCKET)).groupBy("pack").agg(
        F.collect_list("anchors").alias("shared")
    )
    buckets = max(partitions, total // SEGMENT_BUCKET)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = Segments(row)
                shared = np.concatenate([own.shared_here(), *[np.frombuffer(a, "u8") for a in row["shared"] or []]])
                one, _, smallest = own.distinct()
                asked = np.isin(own.anchor[one], shared)
                one, smallest = one[asked], smallest[asked]
                for bucket, places in buckets_of(own.anchor[one], buckets):
                    chosen = one[places]
                    lengths = own.count[chosen] + LENGTH - 1
                    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                    text = own.data[np.repeat(own.start[chosen], lengths) + inside]
                    yield pa.RecordBatch.from_pylist([{
                        "bucket": bucket, "pack": row["pack"], "contents": own.content[chosen].tobytes(),
                        "counts": own.count[chosen].tobytes(), "documents": smallest[places].tobytes(),
                        "n_bytes": len(text), "data": packed(text),
                    }], SENT)

    segments = packs.join(anchors, "pack", "left").mapInArrow(
        send, "bucket bigint, pack bigint, contents binary, counts binary, documents binary, n_bytes bigint, data binary"
    )
    answers = segments.groupBy("bucket").applyInArrow(
        smallest_documents, "pack bigint, contents binary, counts binary, smallest binary"
    ).where(F.length("contents") > 0)
    answers = answers.groupBy("pack").agg(F.collect_list(F.struct("contents", "counts", "smallest")).alias("answers"))
    return packs.join(answers, "pack", "left").mapInArrow(
        clean_packs, "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start:bigint,end:bigint>>"
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


SENT = pa.schema([
    ("bucket", pa.int64()), ("pack", pa.int64()), ("contents", pa.binary()), ("counts", pa.binary()),
    ("documents", pa.binary()), ("n_bytes", pa.int64()), ("data", pa.binary()),
])
CLEANED = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def clean_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            own = Segments(row)
            one, content, smallest = own.distinct()
            # The smallest document of each string: within the pack, unless an answer knows a smaller one.
            counts = own.count[one]
            first = np.cumsum(counts) - counts
            least = np.repeat(smallest, counts)
            known = own.content[one]
            for a in row["answers"] or []:
                told, n = np.frombuffer(a["contents"], "u8"), np.frombuffer(a["counts"], "i8")
                target = np.repeat(first[np.searchsorted(known, told)] - np.cumsum(n) + n, n) + np.arange(n.sum())
                least[target] = unpacked(a["smallest"], 8 * int(n.sum()), "i8")
            step = np.arange(own.count.sum()) - np.repeat(np.cumsum(own.count) - own.count, own.count)
            repeated = least[np.repeat(first[content], own.count) + step] < np.repeat(own.doc, own.count)
            starts = (np.repeat(own.start, own.count) + step)[repeated]
            change = np.bincount(starts, minlength=len(own.data) + 1) - np.bincount(
                starts + LENGTH, minlength=len(own.data) + 1
            )
            covered = np.cumsum(change)[:-1] > 0
            rows = []
            for doc_id, a, b in zip(own.doc_ids.tolist(), own.offsets[:-1].tolist(), own.offsets[1:].tolist()):
                edges = np.flatnonzero(np.diff(covered[a:b], prepend=False, append=False)).tolist()
                rows.append({
                    "doc_id": doc_id, "n_bytes": b - a, "kept": own.data[a:b][~covered[a:b]].tobytes(),
                    "removed": [{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])],
                })
            yield pa.RecordBatch.from_pylist(rows, CLEANED)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings that earlier documents have."""
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
