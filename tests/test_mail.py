"""Spam-classification queries: SQL statements, brute-force Python and model laws."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest
from tessera.plans import mail as P
from tests.oracle import assert_same, duck

EXACT = [
    "mask_emails",
    "mask_urls",
    "mask_currency",
    "mask_numbers",
    "normalized_messages",
    "message_tokens",
    "labelled_mail_corpus",
    "rule_confusion_matrix",
    "rule_metrics",
    "split_overlap_messages",
    "repeated_messages",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_matches_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    assert_same(getattr(P, name)(spark, tables_dir), duck(tables_dir), P.EXPECTED_SQL[name])


# A plain-Python restatement of normalization and tokenization.
_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]+", "normalizedEmail"),
    (r"https?\S+|\w+\.[A-Za-z]{2,4}\S*", "normalizedURL"),
    (r"[£$€₹]", "normalizedCurrency"),
    (r"\d+(\.\d+)?", "normalizedNumbers"),
]


def _terms(body: str, stops: set[str]) -> list[str]:
    for pat, rep in _RULES:
        body = re.sub(pat, rep, body, flags=re.ASCII)
    tokens = [t for t in re.split(r'\s+|[,.()"]', body.lower(), flags=re.ASCII) if t]
    return [t for t in tokens if t.lower() not in stops]


def test_small_normalization_cases(spark):
    from pyspark.sql import functions as F

    from tessera.functions import text as TF

    cases = {
        "Mail bob@example.com now": ["mail", "normalizedemail", "now"],
        "Win £750 today": ["win", "normalizedcurrencynormalizednumbers", "today"],
        "Pay $1,200.50": ["pay", "normalizedcurrencynormalizednumbers", "normalizednumbers"],
        "see https://example.org/a?b=1 ok": ["see", "normalizedurl", "ok"],
        "done.Next step": ["normalizedurl", "step"],
        "my-site.com": ["my-normalizedurl"],
        'Hi (you), "FREE!"': ["hi", "you", "free!"],
        "": [],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "body string")
    got = {r.body: r.tokens for r in df.select("body", TF.tokenize(TF.normalize(F.col("body"))).alias("tokens")).collect()}
    for body, want in cases.items():
        assert got[body] == want, body
    assert got[None] is None


@pytest.mark.parametrize("name", ["logistic_spam_scores", "svm_spam_scores"])
def test_classifiers_beat_majority(spark, data_root, name):
    tables_dir = os.path.join(data_root, "sf0.01")
    rows = getattr(P, name)(spark, tables_dir).collect()
    assert rows
    for r in rows:
        assert r.prediction == (1.0 if r.margin > 0 else 0.0)
    accuracy = sum(r.prediction == r.label for r in rows) / len(rows)
    majority = sum(r.label == 0.0 for r in rows) / len(rows)
    assert accuracy > majority


def test_misclassified_count(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    scores = P.logistic_spam_scores(spark, tables_dir).collect()
    wrong = {r.msg_id for r in scores if r.prediction != r.label}
    got = P.misclassified_messages(spark, tables_dir).collect()
    assert {r.msg_id for r in got} == wrong


def test_spam_score_auc(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    rows = {r.model: r for r in P.spam_score_auc(spark, tables_dir).collect()}
    scores = P.logistic_spam_scores(spark, tables_dir).collect()
    pos = [r.margin for r in scores if r.label == 1.0]
    neg = [r.margin for r in scores if r.label == 0.0]
    # Brute-force AUC: the share of (spam, non-spam) pairs ranked correctly, ties counting half.
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert abs(rows["logistic"].auc - wins / (len(pos) * len(neg))) < 1e-9
    assert rows["svm"].auc > 0.5 and rows["logistic"].n_scored == len(scores)


def test_lines_of_unknown_files_are_set_aside(spark, scratch):
    # Made-up lines for the test.
    rows = [(1, "spam_training.txt", "win"), (2, "drafts.txt", "hello"), (3, None, "x"), (4, "nospam_testing.txt", ""), (5, "SPAM_training.txt", "y")]
    spark.createDataFrame(rows, "msg_id long, file_name string, body string").write.parquet(f"{scratch}/mail_lines.parquet")
    corpus = P.labelled_mail_corpus(spark, scratch, f"{scratch}/unknown").collect()
    assert sorted((r.msg_id, r.body, r.label, r.is_train) for r in corpus) == [(1, "win", 1.0, True), (4, "", 0.0, False)]
    unknown = spark.read.parquet(f"{scratch}/unknown").orderBy("msg_id").collect()
    assert [tuple(r) for r in unknown] == [rows[1], rows[2], rows[4]]


def test_spam_models_get_short_vectors(spark, data_root):
    features = P._featurized(spark, os.path.join(data_root, "sf0.001"))
    assert 0 < features.first().features.size < 262144 // 8
