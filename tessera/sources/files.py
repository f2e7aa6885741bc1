"""Text and CSV readers for the raw file forms of the inputs.

The batch jobs read Parquet tables, but the same data also arrives as plain
files: labelled message files, headered CSV catalogues and WKT line files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_BROADCAST_BLOCKS = 1_000_000  # of about 150 bytes each


def read_labelled_text(spark: SparkSession, path: str, label: float, is_train: bool) -> DataFrame:
    """One row per line of a message file; the file decides label and split."""
    return (
        spark.read.text(path, wholetext=False)
        .withColumnRenamed("value", "body")
        .withColumn("label", F.lit(float(label)))
        .withColumn("is_train", F.lit(bool(is_train)))
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A comma CSV with a header; the schema is inferred only when none is given."""
    reader = spark.read.option("header", True).option("multiLine", False)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_numbered_lines(spark: SparkSession, path: str, id_col: str = "line_no", text_col: str = "line") -> DataFrame:
    """Lines of text files with consecutive 0-based numbers, in the order of file names and lines.

    Lines are counted per file block, and each block then starts where the ones before it
    end.  Only one row per block meets in a single task.  A block is read by one task from
    start to end, so the ids that Spark gives its rows rise by one from line to line.
    The lines themselves aren't shuffled up to ``MAX_BROADCAST_BLOCKS``, about 100 TB.
    """
    text = spark.read.text(path)
    lines = text.select(
        F.col("value").alias(text_col), F.monotonically_increasing_id().alias("row_id"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
    )
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("block").agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n")).select(
        "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first_id")).alias("shift")
    )
    # A block fills a partition or ends a file.
    if len(text.inputFiles()) + text.rdd.getNumPartitions() <= MAX_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    return lines.join(blocks, "block").select((F.col("row_id") + F.col("shift")).alias(id_col), text_col)


def read_message_files(spark: SparkSession, files: dict[str, tuple[float, bool]]) -> DataFrame:
    """The message files as one corpus: ``file_name, body, label, is_train``, every line kept.

    ``files`` maps each path to its (label, is_train).  The parts are stacked
    with ``unionByName``, so repeated lines within and across files all stay.
    """
    parts = [
        read_labelled_text(spark, path, label, is_train).withColumn("file_name", F.lit(path.rstrip("/").split("/")[-1]))
        for path, (label, is_train) in files.items()
    ]
    corpus = parts[0]
    for part in parts[1:]:
        corpus = corpus.unionByName(part)
    return corpus.select("file_name", "body", "label", "is_train")


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """``x, y`` doubles from the first two comma fields of each line; unparsable fields give null."""
    fields = F.split(F.col("value"), ",")
    return spark.read.text(path).select(
        F.trim(F.get(fields, 0)).try_cast("double").alias("x"),
        F.trim(F.get(fields, 1)).try_cast("double").alias("y"),
    )


def read_pixel_lines(spark: SparkSession, path: str) -> DataFrame:
    """Headerless pixel lines numbered in file order: ``row_no, line``."""
    return read_numbered_lines(spark, path, id_col="row_no", text_col="line")


def read_wkt_lines(spark: SparkSession, path: str) -> DataFrame:
    """One WKT geometry per line, numbered from 0 in file order: ``line_no, wkt``."""
    return read_numbered_lines(spark, path, id_col="line_no", text_col="wkt")
