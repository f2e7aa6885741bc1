"""Links between the similar documents of groups of any size.

A group of up to ``BLOCK`` documents is compared in one task.  Larger ones are compared in two
passes.  First every block of a group meets the group's hub, a few of its documents, which
joins nearly all members of a group of copies.  Then only the outsiders, the members that are
not yet in the group's largest component, are compared with all members, block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import component_labels
from tessera.llm.storage import written

BLOCK = 400  # documents of a group that one side of a comparison holds
HUB = 50     # documents of a large group that all others meet first
FILTER_WORDS = 1 << 18  # 64-bit words of the filter that picks texts before they are shuffled
BOTH, ROW, COLUMN = 0, 1, 2


def needed_overlap(n: np.ndarray, m: np.ndarray, similarity: Fraction) -> np.ndarray:
    """What sets of these sizes must share for a Jaccard similarity of ``similarity``."""
    up, down = similarity.numerator, similarity.denominator
    return -(-up * (n + m) // (up + down))


class FullSets:
    """Exact similarity of the shingle sets of one task."""

    def __init__(self, sets: list[np.ndarray], similarity: Fraction):
        self.similarity = similarity
        self.sizes = np.array([len(s) for s in sets])
        self.known, local = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(local, np.cumsum(self.sizes)[:-1])
        self.mark = np.zeros(len(self.known), bool)

    def similar(self, x: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` whose similarity with ``x`` is high enough."""
        needed = needed_overlap(self.sizes[x], self.sizes[others], self.similarity)
        fits = np.minimum(self.sizes[x], self.sizes[others]) >= needed
        others, needed = others[fits], needed[fits]
        self.mark[self.sets[x]] = True
        overlap = np.array([np.count_nonzero(self.mark[self.sets[y]]) for y in others], np.int64)
        self.mark[self.sets[x]] = False
        return others[overlap >= needed]


def screened(groups: DataFrame, sketches: DataFrame, fits: Callable[[np.ndarray, list[np.ndarray]], np.ndarray]) -> DataFrame:
    """Distinct ``doc_id`` and ``leader`` of the members of small groups that may be similar to some other member.

    ``groups`` has (leader, part, doc_id), a group being one part of a leader; ``sketches`` has
    (doc_id, n, sketch).  ``fits(n, sketches)`` tells which members of one group stay.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, leaders = [], []
            for leader, group in zip(batch["leader"].to_pylist(), batch["members"].to_pylist()):
                kept = fits(np.array([m["n"] for m in group]), [np.frombuffer(m["sketch"], "u1") for m in group]).tolist()
                docs += [m["doc_id"] for m, k in zip(group, kept) if k]
                leaders += [leader] * sum(kept)
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(leaders, pa.int64())], ["doc_id", "leader"])

    members = F.collect_list(F.struct("doc_id", "n", "sketch")).alias("members")
    groups = groups.join(sketches, "doc_id").groupBy("leader", "part").agg(members).select("leader", "members")
    return groups.mapInArrow(choose, "doc_id bigint, leader bigint").distinct()


def rows_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` may be in ``ids``: all that are, and few others.

    A bit per hashed id, in a table of bounded size that is broadcast, so that texts nobody asks for aren't shuffled.
    """
    word, bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_WORDS)), F.pmod(F.hash("doc_id"), F.lit(64))
    bits = ids.groupBy(word.alias("word")).agg(F.expr("bit_or(shiftleft(1L, pmod(hash(doc_id), 64)))").alias("bits"))
    return docs.join(F.broadcast(bits), word == F.col("word")).where(F.getbit("bits", bit) == 1).select(*docs.columns)


def block(n_docs: Column | str, size: int, seed: int) -> tuple[Column, Column]:
    """The number of blocks of about ``size`` for ``n_docs`` documents, and the one of this document."""
    blocks = F.ceil(F.col(n_docs) / size).cast("int")
    return blocks, F.pmod(F.xxhash64("doc_id", F.lit(seed)), blocks).cast("int")


def range_of(blocks: Column) -> Column:
    return F.when(blocks > 0, F.sequence(F.lit(0), blocks - 1))


def hub_tasks(large: DataFrame) -> DataFrame:
    """Every member of a large group in one block of its first such group, and the hub in all blocks."""
    first = large.groupBy("doc_id").agg(F.min(F.struct("leader", "n_docs")).alias("g")).select("doc_id", "g.*")
    blocks, own = block("n_docs", BLOCK, 1)
    _, hub = block("n_docs", HUB, 2)
    return first.select(
        "doc_id", "leader", F.lit(0).alias("row"), F.explode(F.when(hub == 0, range_of(blocks)).otherwise(F.array(own))).alias("column"),
        F.lit(BOTH).alias("side"), F.col("doc_id").alias("label"), F.array().cast("array<bigint>").alias("leaders"),
    )


def tasks(members: DataFrame) -> DataFrame:
    """Small groups whole; of larger ones, blocks of outsiders against blocks of all members."""
    # Written, so that the join below has no aggregate on either side and can split a large group.
    counts = members.groupBy("leader", "label").agg(F.count("*").alias("n")).groupBy("leader").agg(
        F.sum("n").alias("n_docs"), F.max(F.struct("n", "label")).alias("most")
    ).where("most.n < n_docs")
    counts = written(counts, "group_sizes")
    placed = members.join(
        counts.select("leader", "n_docs", (F.col("n_docs") - F.col("most.n")).alias("n_out"), F.col("most.label").alias("main")), "leader"
    )
    keep = ["doc_id", "leader", "label", "leaders"]
    small = placed.where(F.col("n_docs") <= BLOCK).select(
        *keep, F.lit(0).alias("row"), F.lit(0).alias("column"), F.lit(BOTH).alias("side")
    )
    large = placed.where(F.col("n_docs") > BLOCK)
    (rows, own_row), (columns, own_column) = block("n_out", BLOCK, 3), block("n_docs", BLOCK, 4)
    outsiders = large.where("label <> main").select(
        *keep, own_row.alias("row"), F.explode(range_of(columns)).alias("column"), F.lit(ROW).alias("side")
    )
    everyone = large.select(*keep, F.explode(range_of(rows)).alias("row"), own_column.alias("column"), F.lit(COLUMN).alias("side"))
    return small.unionByName(outsiders).unionByName(everyone)


def links_of(leader: int, group: pa.Table, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the similar documents of one task; those with equal labels are connected already."""
    ids, side = group["doc_id"].to_numpy(), group["side"].to_numpy()
    part = np.unique(group["label"].to_numpy(), return_inverse=True)[1]
    leaders = group["leaders"].to_pylist()
    bit = {s: 1 << i for i, s in enumerate(sorted({s for own in leaders for s in own if s < leader}))}
    earlier = np.array([sum(bit[s] for s in own if s < leader) for own in leaders], object)
    links = []
    for x in np.flatnonzero(side != COLUMN):
        open_pairs = (part != part[x]) & (side != ROW)
        if side[x] == BOTH:
            open_pairs[: x + 1] = False
        others = np.flatnonzero(open_pairs)
        if earlier[x]:  # pairs that share a smaller leader are compared there
            others = others[(earlier[others] & earlier[x]) == 0]
        found = similar(x, others) if len(others) else others
        parts, first = np.unique(part[found], return_index=True)
        links += [(int(ids[x]), int(y)) for y in ids[found[first]]]
        part[np.isin(part, parts)] = part[x]
    return links


def group_links(members: DataFrame, docs: DataFrame, comparison: Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """Links (a, b) that connect all similar documents that share a group.

    ``members`` has distinct (doc_id, leader), ``leader`` naming the group; ``docs`` has (doc_id, text).
    ``comparison(texts)`` returns a function that, for one text's index, picks the similar ones among other indexes.
    """
    def compare(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("doc_id")
        links = links_of(key[0].as_py(), group, comparison(group["text"].combine_chunks()))
        columns = list(zip(*links)) or [[], []]
        return pa.table({"a": pa.array(columns[0], pa.int64()), "b": pa.array(columns[1], pa.int64())})

    def compared(placed: DataFrame, name: str) -> DataFrame:
        rows = placed.join(wanted, "doc_id")
        return written(rows.groupBy("leader", "row", "column").applyInArrow(compare, "a bigint, b bigint"), name)

    wanted = written(rows_with_ids(docs, members), "candidate_texts")
    sizes = members.groupBy("leader").agg(F.count("*").alias("n_docs")).where(F.col("n_docs") > BLOCK)
    large = written(members.join(sizes, "leader"), "large_groups")
    own = members.groupBy("doc_id").agg(F.collect_set("leader").alias("leaders"))
    members = members.join(own, "doc_id")
    if large.isEmpty():
        return compared(tasks(members.withColumn("label", F.col("doc_id"))), "links")
    hub_links = compared(hub_tasks(large), "hub_links")
    labels = component_labels(hub_links).withColumnRenamed("node", "doc_id")
    members = members.join(labels, "doc_id", "left").withColumn("label", F.coalesce("component", "doc_id")).drop("component")
    return hub_links.unionByName(compared(tasks(written(members, "labelled_members")), "links"))
