"""End-to-end jobs: outputs are written, agree with the queries and satisfy their laws."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import numpy as np
from tessera.plans import digits, films, jobs, mail


def test_spam_classifier_job(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.01")
    rows = {r.model: r for r in jobs.spam_classifier_job(spark, tables_dir, scratch).collect()}
    assert set(rows) == {"logistic", "svm"}
    for r in rows.values():
        total = r.tp + r.fn + r.fp + r.tn
        assert abs(r.accuracy - (r.tp + r.tn) / total) < 1e-12
        assert r.accuracy > (r.fp + r.tn) / total
        assert abs(r.roc_area - (r.recall + r.tn / (r.tn + r.fp)) / 2) < 1e-12
    assert os.path.isdir(os.path.join(scratch, "unknown_files"))


def test_digit_clustering_job(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    rows = jobs.digit_clustering_job(spark, tables_dir, scratch).collect()
    n_valid = spark.read.parquet(os.path.join(tables_dir, "digit_lines.parquet")).count() - spark.read.parquet(
        os.path.join(scratch, "rejected_lines")
    ).count()
    assert sum(r.n_rows for r in rows) == n_valid
    pixels = np.array([r.pixels for r in digits.digit_vectors(spark, tables_dir).collect()])
    spread = pixels.std(axis=0, ddof=1)
    scaled = lambda v: np.divide(v, spread, out=np.zeros_like(v), where=spread > 0)
    centres = np.array([r.centroid for r in sorted(rows)])
    nearest = np.array([((scaled(centres) - own) ** 2).sum(axis=1).argmin() for own in scaled(pixels)])
    for k, row in enumerate(sorted(rows)):  # every centroid is the mean of its rows
        assert (nearest == k).sum() == row.n_rows
        np.testing.assert_allclose(row.centroid, pixels[nearest == k].mean(axis=0), atol=1e-6)
    lines = [ln for f in glob.glob(os.path.join(scratch, "centroids", "part-*")) for ln in open(f).read().splitlines()]
    assert len(lines) == len(rows) and all(len(ln.split(",")) == 784 for ln in lines)


def test_naive_bayes_spam_job(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.01")
    got = {r.msg_id: r for r in jobs.naive_bayes_spam_job(spark, tables_dir, scratch).collect()}
    corpus = {r.msg_id: r for r in mail.labelled_mail_corpus(spark, tables_dir).collect()}
    words, terms = {0.0: Counter(), 1.0: Counter()}, {i: Counter() for i in corpus}
    for r in mail.hashed_term_counts(spark, tables_dir).collect():
        terms[r.msg_id][r.bucket] = r["count"]
        if corpus[r.msg_id].is_train:
            words[corpus[r.msg_id].label][r.bucket] += r["count"]
    n = Counter(r.label for r in corpus.values() if r.is_train)
    totals = {c: w.total() + 262_144 for c, w in words.items()}
    assert got.keys() == {i for i, r in corpus.items() if not r.is_train}
    for i, row in got.items():
        want = math.log((n[1.0] + 1) / (n[0.0] + 1)) + sum(
            k * math.log((words[1.0][b] + 1) / totals[1.0] / ((words[0.0][b] + 1) / totals[0.0])) for b, k in terms[i].items()
        )
        assert abs(row.score - want) < 1e-6 * max(1, abs(want)) and row.prediction == (row.score > 0) and row.label == corpus[i].label
    report = spark.read.parquet(os.path.join(scratch, "report")).first()
    assert report.tp + report.fn + report.fp + report.tn == len(got) and report.accuracy > 0.9


def ridge_hits(spark, tables_dir, corpus, l2) -> int:
    """Spam found in five folds by Newton steps for the weights of the messages instead of those of the terms."""
    train = [m for m in corpus if m.is_train]
    row, normalized = {m.msg_id: i for i, m in enumerate(train)}, dict(mail.normalized_messages(spark, tables_dir).collect())
    first, found = {}, 0
    for m in train:
        first[normalized[m.msg_id]] = min(first.get(normalized[m.msg_id], m.msg_id), m.msg_id)
    fold = np.array([first[normalized[m.msg_id]] % 5 for m in train])
    counts = [r for r in mail.hashed_term_counts(spark, tables_dir).collect() if r.msg_id in row]
    column = {b: i for i, b in enumerate({r.bucket for r in counts})}
    tf, spam = np.zeros((len(train), len(column))), np.array([m.label for m in train])
    for r in counts:
        tf[row[r.msg_id], column[r.bucket]] = r["count"]
    for k in range(5):
        own, n = fold == k, (fold != k).sum()
        x = tf * np.log((n + 1) / ((tf[~own] > 0).sum(axis=0) + 1))
        gram, a = x[~own] @ x[~own].T, np.zeros(n)
        for _ in range(60):
            p = 1 / (1 + np.exp(-np.clip(gram @ a, -500, 500)))
            h = np.maximum(p * (1 - p), 1e-12)
            step = np.linalg.solve(gram * h[:, None] / n + l2 * np.eye(n), (spam[~own] - p) / n - l2 * a)
            a += step * min(1.0, 5 / max(np.abs(gram @ step).max(), 1e-12))
        found += ((x[own] @ (x[~own].T @ a) > 0) & (spam[own] == 1)).sum()
    return int(found)


def test_spam_tuning_job(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    rows = jobs.spam_tuning_job(spark, tables_dir, scratch, strengths=(0.01, 1.0)).collect()
    corpus = mail.labelled_mail_corpus(spark, tables_dir).collect()
    assert [r.l2 for r in rows] == [0.01, 1.0] and sum(r.is_best for r in rows) == 1
    for r in rows:
        assert r.tp + r.fn == sum(m.is_train and m.label == 1.0 for m in corpus)
        assert r.fp + r.tn == sum(m.is_train and m.label == 0.0 for m in corpus)
        assert abs(r.tp - ridge_hits(spark, tables_dir, corpus, r.l2)) <= 1  # a margin may be as good as 0
    report = spark.read.parquet(os.path.join(scratch, "report")).first()
    assert report.tp + report.fn + report.fp + report.tn == sum(not m.is_train for m in corpus)


def test_digit_cluster_count_job(spark, data_root):
    rows = jobs.digit_cluster_count_job(spark, os.path.join(data_root, "odd"), range(2, 5), max_iter=20).collect()
    assert [r.k for r in rows] == [2, 3, 4] and len({r.n_rows for r in rows}) == 1 and rows[-1].cost < rows[0].cost
    assert [r.k for r in rows if r.is_best] == [max(rows, key=lambda r: (r.silhouette, -r.k)).k]


def test_cluster_counts_make_the_vectors_once(spark, scratch, monkeypatch):
    counted, count = [], jobs.C.distinct_vectors_upto
    monkeypatch.setattr(jobs.C, "distinct_vectors_upto", lambda z, k: counted.append(k) or count(z, k))
    lines = [(i, ",".join(str((i * j * j) % 256) for j in range(784))) for i in range(6)]
    spark.createDataFrame([*lines, (6, lines[0][1])], "row_no long, line string").write.parquet(f"{scratch}/digit_lines.parquet")
    rows = jobs.digit_cluster_count_job(spark, scratch, range(2, 9), max_iter=3).collect()
    assert [(r.k, r.n_rows) for r in rows] == [(k, 7) for k in range(2, 7)] and abs(rows[-1].cost) < 1e-9
    assert len(counted) == 1
