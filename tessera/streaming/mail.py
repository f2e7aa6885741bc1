"""Streaming spam scoring with a model fitted beforehand in batch.

The feature pipeline and the logistic model are fitted once on the training
files; the stream then scores test lines as they arrive.  Scoring is a pure
per-row transform, so the Parquet file sink (which commits each batch once)
gives exactly one output row per test line across restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text as X
from tessera.streaming.sources import read_parquet_stream, run_available


def fit_scoring_model(corpus: DataFrame) -> PipelineModel:
    """Feature pipeline plus logistic regression, fitted on the training rows of ``corpus``."""
    train = X.with_terms(corpus.where("is_train")).select("msg_id", "label", "terms")
    features = X.fit_features(train)
    model = X.logistic_regression().fit(features.transform(train))
    return PipelineModel(stages=[features, model])


def saved_scoring_model(corpus: DataFrame, path: str) -> PipelineModel:
    """The model saved at ``path``; fitted on ``corpus`` and saved there if there is none yet.

    A marker beside the model is written last, so a model cut off while saving is fitted again.
    """
    spark, marker = corpus.sparkSession, f"{path}_saved"
    try:
        spark.read.parquet(marker)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        fit_scoring_model(corpus).write().overwrite().save(path)
        spark.range(1).write.mode("overwrite").parquet(marker)
    return PipelineModel.load(path)


def score_stream(
    spark: SparkSession, lines_path: str, model: PipelineModel, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score every arriving test line: ``msg_id, label, margin, prediction``."""
    lines = read_parquet_stream(spark, lines_path, max_files_per_trigger).select("msg_id", "file_name", "body")
    corpus, _ = X.split_corpus(lines)
    test = X.with_terms(corpus.where(~F.col("is_train"))).select("msg_id", "label", "terms")
    scored = X.score(model, test)
    query = (
        scored.writeStream.outputMode("append").format("parquet").option("path", out_path)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_available(query)
    return spark.read.schema("msg_id bigint, label double, margin double, prediction double").parquet(out_path)
