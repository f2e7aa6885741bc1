"""Ranked search against plain Python, and fill-in-the-middle as an exact round trip.  All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import fill_in_middle, lexical_search


def ranked(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """(item_id, rank, doc_id, score) by scoring every pair."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    counts = {i: Counter(terms(text)) for i, text in docs}
    counts = {i: c for i, c in counts.items() if c}
    n, total = len(counts), sum(c.total() for c in counts.values())
    result = []
    for item, text in queries:
        scores = Counter()
        for t in set(terms(text)):
            w = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for c in counts.values()) + 1)))
            for i, c in counts.items():
                m = 100 - 50 + 50 * c.total() * n // total
                scores[i] += w * (10**9 * c[t] // (1000 * c[t] + 20 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        result += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(result)


def test_search_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_TILE", 3)
    r = random.Random(8)
    words = ["the", "The", "été", "x1", "Éa", "日本", "a_b", "don't", *["".join(r.choices("abcd", k=3)) for _ in range(60)]]
    docs = [(i, " ".join(r.choices(words, k=r.randint(0, 40)))) for i in range(150)]
    docs += [(i + 150, text) for i, text in docs[:40]] + [(500, None), (501, " .,"), (502, "the " * 50_000)]
    queries = [(q, ", ".join(r.choices(words, k=r.randint(1, 15)))) for q in range(8)] + [(90, None), (91, ""), (92, "unseen")]
    frames = spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame(queries, "item_id long, text string")
    got = sorted(tuple(row) for row in lexical_search.rank_documents(*frames, k=7).collect())
    assert got == ranked(docs, [q for q in queries if q[1]], 7)
    assert lexical_search.rank_documents(frames[0].limit(0), frames[1]).count() == 0
    assert lexical_search.rank_documents(frames[0], frames[1].limit(0)).count() == 0


def test_skip_list_reaches_every_rank():
    r = random.Random(1)
    for n in (0, 1, 15, 16, 17, 300, 5000):
        widths = [r.randint(1, 9) for _ in range(n)]
        units = fill_in_middle.SkipList(widths)
        assert [units.place(k) for k in range(n + 1)] == np.cumsum([0, *widths]).tolist()


def test_middles_are_cut_between_lines_and_restored(spark):
    texts = [None, "", "\n", "one line", "a\nb", "é😀\n\nb\n", "has <S> inside", *["\n".join("xyz<P"[k % 5] * k for k in range(n)) for n in range(2, 40)], "long\n" * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), fill_in_middle.fill_in_middle("doc_id", "text", percent=100).alias("m"))
    forms = Counter()
    for doc_id, text, m, back in made.select("*", fill_in_middle.restored("m.output", "m.form")).collect():
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
        a, b = sorted(int(h[k : k + 8], 16) % (len(units) + 1) for k in (0, 8))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        want = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[m.form]
        assert (m.units, m.output, back) == (len(units), want, text)
        assert (m.prefix_chars, m.middle_chars) == ((None, None) if m.form == "plain" else (len(prefix), len(middle)))
        forms[m.form] += 1
    assert forms["plain"] == 3 and min(forms.values()) > 2
