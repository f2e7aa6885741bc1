"""Corpus preparation: from raw documents to packed training sequences.

Every stage takes (spark, docs, tables_dir) and works on all documents that the stage
before kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import drop_contaminated
from tessera.llm.ngram_join import near_duplicates
from tessera.llm.packing import pack, token_pieces
from tessera.llm.pii import masked
from tessera.llm.quality import judge_documents, without_boilerplate
from tessera.llm.storage import written
from tessera.llm.tokenizing import tokenizer_json
from tessera.sources.tables import read_table


def with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text and its length."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that fail the quality rules; take boilerplate lines out of the others."""
    others = [c for c in docs.columns if c not in ("source", "text")]
    kept = judge_documents(docs.select(F.struct(*others).alias("row"), "source", "text")).where("kept")
    cleaned = kept.select("row", "source", without_boilerplate(F.col("text"), F.col("removed")).alias("text"))
    return with_text(cleaned.select("row.*", "source", "text"), F.col("text")).select(*docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates, one with the smallest ``doc_id``.

    Rows are told apart by a key of their own, so a ``doc_id`` may occur several times.
    """
    # Written, because the keys would change if the rows were read in other partitions.
    rows = written(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_key")), "keyed_rows")
    groups = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "row.text"), size=5, similarity="0.8")
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id")
    first = rows.select("row_key", "row.doc_id").join(groups, "row_key").groupBy("component_id").agg(
        F.min(F.struct("doc_id", "row_key")).alias("first")
    )
    return rows.join(first.select("first.row_key"), "row_key", "left_semi").select("row.*")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def personal_data_masking(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in every text by the name of its kind."""
    return with_text(docs, masked("text")).select(*docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of token ids, in 2 bytes each, with their places in sequences of 1,024 tokens."""
    return pack(token_pieces(docs, tokenizer_json("byte_bpe_50k.json"), id_bytes=2))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("decontamination", benchmark_decontamination),
    ("personal data", personal_data_masking),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to what the one before wrote."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
