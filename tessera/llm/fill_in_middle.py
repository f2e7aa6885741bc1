"""Fill-in-the-middle: move a part of a text to its end, so that a model learns to fill gaps.

Cuts fall between units, here lines.  Each text's units lie in an indexable skip list: every
node of a lane carries how many units and how many code points it spans.  Going down the lanes
and adding up widths turns the rank of a cut into its exact place in the text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPAN = 16  # nodes of a lane under one node of the next


class SkipList:
    """Units in order, each with its width in code points, under express lanes."""

    def __init__(self, widths: list[int]):
        units, chars = np.ones(len(widths), np.int64), np.array(widths, np.int64)
        self.lanes = [(units.tolist(), widths)]
        while len(units) > SPAN:
            starts = np.arange(0, len(units), SPAN)
            units, chars = np.add.reduceat(units, starts), np.add.reduceat(chars, starts)
            self.lanes.append((units.tolist(), chars.tolist()))

    def place(self, rank: int) -> int:
        """Code points before the unit with this rank, counted from 0."""
        node = units_passed = place = 0
        for units, chars in reversed(self.lanes):
            node *= SPAN
            while node < len(units) and units_passed + units[node] <= rank:
                units_passed += units[node]
                place += chars[node]
                node += 1
        return place


def line_widths(text: str) -> list[int]:
    """Code points of each line with its newline."""
    widths = [len(line) + 1 for line in text.split("\n")]
    widths[-1] -= 1
    return widths if widths[-1] else widths[:-1]


def rearranged(doc_id: int | None, text: str | None, seed: int, percent: int, suffix_first: int) -> tuple:
    """Units, form, code points of prefix and middle, and the new text."""
    text = text or ""
    widths = line_widths(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or chosen % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(widths), "plain", None, None, text
    units = SkipList(widths)
    a, b = (units.place(rank) for rank in sorted((first % (len(widths) + 1), second % (len(widths) + 1))))
    if order % 100 < suffix_first:
        return len(widths), "spm", a, b - a, f"{SUFFIX}{text[b:]}{PREFIX}{text[:a]}{MIDDLE}{text[a:b]}"
    return len(widths), "psm", a, b - a, f"{PREFIX}{text[:a]}{SUFFIX}{text[b:]}{MIDDLE}{text[a:b]}"


def fill_in_middle(doc_id: Column | str, text: Column | str, seed: int = 7, percent: int = 50, suffix_first: int = 50) -> Column:
    """A struct of ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of them with the suffix
    before the prefix (``spm``), the others prefix first (``psm``).  Both choices and the cuts
    depend on ``seed`` and ``doc_id`` alone, so repeated rows agree.  Texts that are empty or
    hold a marker stay as they are (``plain``, with null for both widths); a null text counts as empty.
    """
    @F.pandas_udf("units bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    def rearrange(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        ids = [None if pd.isna(i) else int(i) for i in ids]
        rows = [rearranged(i, t, seed, percent, suffix_first) for i, t in zip(ids, texts)]
        table = pd.DataFrame(rows, columns=["units", "form", "prefix_chars", "middle_chars", "output"])
        return table.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return rearrange(doc_id, text)


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
    )


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was rearranged, with digests of its new text and of the text restored from that."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    made = docs.select("doc_id", fill_in_middle("doc_id", "text", percent=100).alias("made")).select("doc_id", "made.*")
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
