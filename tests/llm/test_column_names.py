"""Steps keep every column of their input, also those named like the ones they use themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import packing, quality, url_rules

CLASHING = ["words", "worded_lines", "kept", "n_words", "removed", "row", "row_key", "lost_key", "others", "best", "n", "rank", "block", "earlier", "first"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [" ".join(f"{c}{i}" for i in range(30)) for c in "abcd"] + ["short", "", None]
    rows = [(i, t, "en", "site", len(t or "")) for i, t in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in CLASHING])


@pytest.mark.parametrize("stage, ids", [("quality_rules", [0, 1, 2, 3, 7]), ("near_duplicate_removal", [0, 1, 2, 3, 4, 5, 6])])
def test_pipeline_stages_keep_columns(spark, docs, stage, ids):
    got = getattr(corpus_pipeline, stage)(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(str, got.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id in ids)


def test_other_columns_are_kept(spark, docs):
    judged = quality.judge_documents(docs)
    untouched = [c for c in docs.columns if c not in ("kept", "n_words", "removed")]
    assert sorted(map(str, judged.select(*untouched).collect())) == sorted(map(str, docs.select(*untouched).collect()))

    pages = docs.withColumn("url", F.concat(F.lit("http://a.com/"), "doc_id"))
    rules = spark.createDataFrame([("com", "/1", "block")], "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, rules)
    assert {r.doc_id: (r.best, r.verdict) for r in got.collect()} == {i: (f"best{i}", "block" if i == 1 else "allow") for i in range(8)}

    pieces = docs.select("*", F.lit(0).alias("piece"), (F.col("doc_id") + 1).alias("length"))
    packed = packing.pack(pieces, capacity=16)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert sorted(map(str, packed.select(*pieces.columns).collect())) == sorted(map(str, pieces.collect()))
