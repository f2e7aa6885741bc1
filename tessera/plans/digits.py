"""Runnable pixel-clustering queries over a folder of input tables.

Each function takes ``(spark, tables_dir)`` and reads ``digit_lines``.
Malformed lines are written to a quarantine folder under the session's
shared directory unless a path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cluster as C
from tessera.session import work_path
from tessera.sources import tables
from tessera.sources.sinks import write_quarantine

SEED = 42


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.split_pixel_lines(tables.digit_lines(spark, tables_dir))[0]


def digit_vectors(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid pixel rows as arrays of 784 doubles; other lines go to quarantine."""
    valid, rejected = C.split_pixel_lines(tables.digit_lines(spark, tables_dir))
    write_quarantine(rejected, quarantine_path or work_path(spark, "quarantine", "digit_lines"))
    return valid


def digit_dimension_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dimension_stats(_vectors(spark, tables_dir))


def _standardized(spark: SparkSession, tables_dir: str):
    vectors = _vectors(spark, tables_dir)
    stats = C.fit_scaler(vectors)
    return vectors.select("row_no", C.standardize(F.col("pixels"), stats).alias("z")), stats


def standardized_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _standardized(spark, tables_dir)[0]


def unscaled_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    z, stats = _standardized(spark, tables_dir)
    return z.select("row_no", C.unscale(F.col("z"), stats).alias("pixels"))


def digit_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal components of the standardized digits."""
    return C.principal_components(*_standardized(spark, tables_dir))


def _clustered(spark: SparkSession, tables_dir: str):
    """Fit k-means on cached standardized vectors; the cache is released after the fit."""
    z, stats = _standardized(spark, tables_dir)
    cached = z.cache()
    model = C.fit_kmeans(cached, seed=SEED)
    cached.unpersist()
    return z, stats, model


def digit_cluster_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    z, _, model = _clustered(spark, tables_dir)
    return C.assign(model, z)


def _centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    z, stats, model = _clustered(spark, tables_dir)
    return C.centroids(model, stats, C.assign(model, z))


def centroid_pixel_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.pixel_grid(_centroids(spark, tables_dir))


_VALID = """
lines AS (SELECT row_no, line, string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), ',') AS f FROM digit_lines),
valid AS (SELECT row_no, f FROM lines
          WHERE len(f) = 784
            AND list_bool_and(list_transform(f, lambda v: regexp_full_match(v, '0*[0-9]{1,3}')
                                                   AND TRY_CAST(v AS INTEGER) <= 255)))"""

DIGIT_VECTORS_SQL = f"""WITH {_VALID}
SELECT row_no, list_transform(f, lambda v: CAST(v AS DOUBLE)) AS pixels FROM valid"""

DIGIT_DIMENSION_STATS_SQL = f"""WITH {_VALID},
cells AS (SELECT row_no, CAST(unnest(f) AS DOUBLE) AS v, generate_subscripts(f, 1) - 1 AS dim FROM valid)
SELECT CAST(dim AS INTEGER) AS dim, count(*) AS n_rows, avg(v) AS mean,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(v) END AS std
FROM cells GROUP BY dim"""

EXPECTED_SQL = {
    "digit_vectors": DIGIT_VECTORS_SQL,
    "digit_dimension_stats": DIGIT_DIMENSION_STATS_SQL,
}
