"""Clustering of pixel vectors: parsing, standardization, k-means and centroid views.

Each input line is a flat 28 x 28 image of 0-255 integers.  Dimensions are
standardized to mean 0 and unit sample deviation, k-means runs on the
standardized vectors, and centroids are mapped back to pixel units.  Only
model-sized values (784 means and deviations, k centroids) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import strip_space

DIMENSIONS = 784
SIDE = 28

# A whole line of unsigned integers.  Possessive repeats keep matching iterative on long lines.
_FIELDS = r"\A[0-9]++(?:,[0-9]++)*+\z"


def split_pixel_lines(lines: DataFrame, dims: int = DIMENSIONS) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): valid rows are ``row_no, pixels``; rejected keep ``row_no, line``.

    A line is valid when, trimmed of white space, it has exactly ``dims``
    comma-separated fields, each an unsigned integer from 0 to 255.
    """
    text = strip_space(F.col("line"))
    pixels = F.when(text.rlike(_FIELDS), F.split(text, ",", -1).try_cast("array<double>"))
    ok = (F.size("pixels") == dims) & (F.array_max("pixels") <= 255)
    # Exploding an array of one keeps the filters below from parsing each line again.
    parsed = lines.select("row_no", "line", F.explode(F.array(pixels)).alias("pixels"))
    checked = parsed.select("*", F.coalesce(ok, F.lit(False)).alias("ok"))
    valid = checked.where("ok").select("row_no", "pixels")
    return valid, checked.where(~F.col("ok")).select("row_no", "line")


@dataclass
class ScalerStats:
    """Per-dimension count, mean and sample standard deviation."""

    n_rows: int
    mean: list[float]
    std: list[float]


def fit_scaler(vectors: DataFrame, col: str = "pixels") -> ScalerStats:
    """Means and sample deviations in one aggregate (a deviation over one row is 0)."""
    if vectors.isEmpty():
        return ScalerStats(0, [], [])
    summary = vectors.select(
        Summarizer.metrics("mean", "std", "count").summary(array_to_vector(F.col(col))).alias("s")
    ).first()["s"]
    n = int(summary["count"])
    std = [0.0 if n <= 1 else float(v) for v in summary["std"].toArray()]
    return ScalerStats(n, [float(v) for v in summary["mean"].toArray()], std)


def dimension_stats(vectors: DataFrame, col: str = "pixels") -> DataFrame:
    """``dim, n_rows, mean, std`` per dimension, from the same single aggregate."""
    spark = vectors.sparkSession
    stats = fit_scaler(vectors, col)
    rows = [(i, stats.n_rows, m, s) for i, (m, s) in enumerate(zip(stats.mean, stats.std))]
    return spark.createDataFrame(rows, "dim int, n_rows bigint, mean double, std double")


def standardize(values: Column, stats: ScalerStats) -> Column:
    """``(v - mean) / std`` per dimension, 0 where the deviation is 0."""
    mean, std = F.lit(stats.mean), F.lit(stats.std)
    return F.transform(
        values,
        lambda v, i: F.when(F.get(std, i) == 0, F.lit(0.0)).otherwise((v - F.get(mean, i)) / F.get(std, i)),
    )


def unscale(values: Column, stats: ScalerStats) -> Column:
    """``z * std + mean`` per dimension: the inverse of ``standardize``."""
    mean, std = F.lit(stats.mean), F.lit(stats.std)
    return F.transform(values, lambda z, i: z * F.get(std, i) + F.get(mean, i))


def kmeans(k: int = 10, max_iter: int = 100, tol: float = 1e-4, seed: int = 42) -> KMeans:
    """k-means with Euclidean distance and parallel k-means++ initialization."""
    return KMeans(
        featuresCol="features", predictionCol="cluster", k=k, maxIter=max_iter, tol=tol, seed=seed,
        distanceMeasure="euclidean",
    )


def distinct_vectors_upto(standardized: DataFrame, k: int) -> int:
    """How many distinct vectors there are, counting no further than ``k``."""
    return standardized.select(F.xxhash64("z").alias("h")).distinct().limit(k).count()


def features(standardized: DataFrame) -> DataFrame:
    """The vectors in ``features``, made from ``z`` unless they are there already."""
    made = F.col("features") if "features" in standardized.columns else array_to_vector(F.col("z"))
    return standardized.select(made.alias("features"))


def fit_kmeans(standardized: DataFrame, k: int = 10, max_iter: int = 100, tol: float = 1e-4, seed: int = 42) -> KMeansModel:
    """k-means on the ``z`` column; with fewer than ``k`` distinct vectors, one cluster each."""
    k_eff = max(1, min(k, distinct_vectors_upto(standardized, k)))
    return kmeans(k_eff, max_iter, tol, seed).fit(features(standardized))


def assign(model: KMeansModel, standardized: DataFrame) -> DataFrame:
    """``row_no, cluster, distance``: nearest centroid in standardized space."""
    centres = F.lit([[float(v) for v in c] for c in model.clusterCenters()])
    scored = model.transform(standardized.select("row_no", "z", array_to_vector(F.col("z")).alias("features")))
    centre = F.get(centres, F.col("cluster"))
    sq = F.aggregate(F.zip_with(F.col("z"), centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, d: s + d)
    return scored.select("row_no", F.col("cluster").cast("int").alias("cluster"), F.sqrt(sq).alias("distance"))


def clustering_quality(model: KMeansModel, standardized: DataFrame) -> tuple[int, float, float]:
    """Rows, summed squared distance to the nearest centroid, and mean silhouette.

    The silhouette uses squared distances.  Both need only a summary of each cluster, no pairs of rows:
    a cluster's squared distances are those to its own mean, and that mean's to the centroid once per row.
    """
    clustered = model.transform(features(standardized))
    summary = Summarizer.metrics("count", "mean", "variance").summary(F.col("features")).alias("s")
    n_rows, cost = 0, 0.0
    for cluster, s in clustered.groupBy("cluster").agg(summary).collect():  # one row per cluster
        spread = (s["count"] - 1) * s["variance"].toArray().sum() if s["count"] > 1 else 0.0
        n_rows += s["count"]
        cost += float(spread + s["count"] * ((s["mean"].toArray() - model.clusterCenters()[cluster]) ** 2).sum())
    evaluator = ClusteringEvaluator(predictionCol="cluster", featuresCol="features", distanceMeasure="squaredEuclidean")
    return n_rows, cost, float(evaluator.evaluate(clustered))


def principal_components(standardized: DataFrame, stats: ScalerStats, least_share: float = 1e-9) -> DataFrame:
    """``component, variance, share, cumulative_share, direction``, largest variance first.

    The covariance matrix is one aggregate over the rows; only that matrix, whose size doesn't
    depend on the number of rows, is decomposed on the driver.  Components with less than
    ``least_share`` of the variance are left out.
    """
    schema = "component int, variance double, share double, cumulative_share double, direction array<double>"
    varying = sum(s != 0 for s in stats.std)  # each standardized dimension has a variance of 1
    if stats.n_rows < 2 or not varying:
        return standardized.sparkSession.createDataFrame([], schema)
    features = standardized.select(array_to_vector(F.col("z")).alias("features"))
    model = PCA(k=len(stats.std), inputCol="features", outputCol="components").fit(features)
    shares, directions = model.explainedVariance.toArray(), model.pc.toArray().T
    kept = shares >= least_share
    rows = zip(range(1, len(shares) + 1), shares[kept] * varying, shares[kept], shares[kept].cumsum(), directions[kept])
    return standardized.sparkSession.createDataFrame([(i, *map(float, v), d.tolist()) for i, *v, d in rows], schema)


def centroids(model: KMeansModel, stats: ScalerStats, assignments: DataFrame) -> DataFrame:
    """``cluster, centroid, n_rows`` with centroids in original units."""
    spark = assignments.sparkSession
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    centres = spark.createDataFrame(rows, "cluster int, z array<double>")
    counts = assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_rows"))
    return centres.join(counts, "cluster", "left").select(
        "cluster",
        unscale(F.col("z"), stats).alias("centroid"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
    )


def pixel_grid(centres: DataFrame, side: int = SIDE) -> DataFrame:
    """``cluster, row, col, intensity``: centroids laid out row-major, clamped to 0-255."""
    cells = centres.select("cluster", F.posexplode("centroid").alias("pos", "v"))
    return cells.select(
        "cluster",
        (F.col("pos") / side).cast("int").alias("row"),
        (F.col("pos") % side).cast("int").alias("col"),
        F.least(F.greatest(F.col("v"), F.lit(0.0)), F.lit(255.0)).alias("intensity"),
    )
