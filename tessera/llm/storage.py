"""Cutting lineage with tables written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import fresh_path

NO_ID = -(2**63)  # stands for a missing doc_id where ids are kept in arrays


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "llm", name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
