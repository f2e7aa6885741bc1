"""Reading the raw input tables.

Every input is one Parquet dataset per table inside a folder.  Readers select
only the columns a job needs so that the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def film_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "film_ratings", ["user_id", "film_id", "rating", "rated_at"])


def films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "films", ["film_id", "title", "genres"])


def mail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mail_lines", ["msg_id", "file_name", "body"])


def digit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "digit_lines", ["row_no", "line"])


def districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "districts", ["line_no", "wkt"])


def geo_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geo_posts", ["x", "y", "posted_at"])
