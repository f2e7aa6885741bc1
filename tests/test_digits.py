"""Pixel clustering: parsing against SQL, scaling laws and k-means laws."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import cluster as C
from tessera.plans import digits as P
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["digit_vectors", "digit_dimension_stats"])
def test_matches_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    assert_same(getattr(P, name)(spark, tables_dir), duck(tables_dir), P.EXPECTED_SQL[name], places=6)


def test_quarantine(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    q = os.path.join(scratch, "q")
    valid = {r.row_no for r in P.digit_vectors(spark, tables_dir, quarantine_path=q).collect()}
    bad = {r.row_no for r in spark.read.parquet(q).collect()}
    total = {r.row_no for r in spark.read.parquet(os.path.join(tables_dir, "digit_lines.parquet")).collect()}
    assert bad and not valid & bad and valid | bad == total


def test_small_vectors(spark):
    lines = spark.createDataFrame(
        [(0, "1,7,0"), (1, "2,7,0 \r"), (2, "3,7,1"), (3, "1,2"), (4, "1,,3"), (5, "256,1,1"), (6, "NaN,1,1"), (7, "1.5,1,1")],
        "row_no long, line string",
    )
    valid, rejected = C.split_pixel_lines(lines, dims=3)
    assert sorted(r.row_no for r in rejected.collect()) == [3, 4, 5, 6, 7]
    stats = C.fit_scaler(valid)
    assert stats.n_rows == 3
    assert np.allclose(stats.std, [1.0, 0.0, 0.577350269], atol=1e-9)
    z = {r.row_no: r.z for r in valid.select("row_no", C.standardize(F.col("pixels"), stats).alias("z")).collect()}
    assert np.allclose(z[0], [-1.0, 0.0, -0.577350269], atol=1e-9)


def test_kmeans_recovers_groups(spark):
    rows = [(0, [0.0, 0.0, 7.0]), (1, [2.0, 2.0, 7.0]), (2, [100.0, 100.0, 7.0]), (3, [102.0, 102.0, 7.0])]
    df = spark.createDataFrame(rows, "row_no long, pixels array<double>")
    stats = C.fit_scaler(df)
    z = df.select("row_no", C.standardize(F.col("pixels"), stats).alias("z"))
    model = C.fit_kmeans(z, k=2, seed=1)
    cents = C.centroids(model, stats, C.assign(model, z)).collect()
    got = sorted(tuple(round(v, 9) for v in r.centroid) for r in cents)
    assert got == [(1.0, 1.0, 7.0), (101.0, 101.0, 7.0)]
    assert sorted(r.n_rows for r in cents) == [2, 2]


def test_standardize_and_unscale_laws(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    z = np.array([r.z for r in P.standardized_digits(spark, tables_dir).orderBy("row_no").collect()])
    assert np.all((np.abs(z.mean(axis=0)) < 1e-9))
    sd = z.std(axis=0, ddof=1)
    assert np.all(np.isclose(sd, 1.0) | np.all(z == 0, axis=0))
    orig = {r.row_no: r.pixels for r in P._vectors(spark, tables_dir).collect()}
    stats = C.fit_scaler(P._vectors(spark, tables_dir))
    for r in P.unscaled_digits(spark, tables_dir).collect():
        for d, v in enumerate(r.pixels):
            want = orig[r.row_no][d] if stats.std[d] != 0 else stats.mean[d]
            assert abs(v - want) <= 1e-9 * max(1.0, abs(want))


def test_assignments_and_centroids(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    z, stats, model = P._clustered(spark, tables_dir)
    centres = np.array(model.clusterCenters())
    zs = {r.row_no: np.array(r.z) for r in z.collect()}
    assigned = P.digit_cluster_assignments(spark, tables_dir).collect()
    assert len(assigned) == len(zs)
    for r in assigned:
        d = np.sqrt(((centres - zs[r.row_no]) ** 2).sum(axis=1))
        assert d[r.cluster] <= d.min() + 1e-9
        assert abs(r.distance - d[r.cluster]) <= 1e-9 * max(1.0, d[r.cluster])
    grid = P.centroid_pixel_grid(spark, tables_dir)
    per = grid.groupBy("cluster").count().collect()
    assert all(r["count"] == 784 for r in per)
    assert grid.where((F.col("intensity") < 0) | (F.col("intensity") > 255)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_components_equal_those_of_numpy(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    z = np.array([r.z for r in P.standardized_digits(spark, tables_dir).collect()])
    want = np.linalg.eigvalsh(np.cov(z.T))[::-1]
    got = P.digit_components(spark, tables_dir).orderBy("component").collect()
    kept = want[want >= 1e-9 * want.sum()]
    assert [r.component for r in got] == list(range(1, len(kept) + 1)) and len(kept) < len(z)
    np.testing.assert_allclose([r.variance for r in got], kept, rtol=1e-6, atol=1e-6)
    assert abs(got[-1].cumulative_share - 1) < 1e-6
    directions = np.array([r.direction for r in got])
    np.testing.assert_allclose(directions @ directions.T, np.eye(len(got)), atol=1e-6)
    np.testing.assert_allclose(np.var(z @ directions.T, axis=0, ddof=1), kept, atol=1e-6)


def test_components_need_two_different_rows(spark):
    for rows in ([], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        vectors = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "row_no long, pixels array<double>")
        stats = C.fit_scaler(vectors)
        assert C.principal_components(vectors.select("row_no", F.col("pixels").alias("z")), stats).count() == 0


def test_clustering_quality_equals_all_pairs(spark):
    points = np.random.default_rng(3).normal(size=(40, 3)) + np.repeat([[0, 0, 0], [6, 0, 0]], 20, axis=0)
    z = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "row_no long, z array<double>")
    model = C.fit_kmeans(z, k=4)
    cluster = np.array([r.cluster for r in C.assign(model, z).orderBy("row_no").collect()])
    apart = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    scores = []
    for i, own in enumerate(cluster):
        mates = (cluster == own) & (np.arange(40) != i)
        b = min(apart[i, cluster == c].mean() for c in set(cluster) - {own})
        a = apart[i, mates].mean() if mates.any() else b
        scores.append((b - a) / max(a, b))
    centres = np.array(model.clusterCenters())
    n, cost, silhouette = C.clustering_quality(model, z)
    assert n == 40 and abs(silhouette - np.mean(scores)) < 1e-9
    assert abs(cost - ((points[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1).sum()) < 1e-9
