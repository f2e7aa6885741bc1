"""Streaming rating merges: current ratings and running counts per film.

``upsert_current_ratings`` keeps no streaming state.  Each micro-batch is merged into a table
that records the last batch, so a batch replayed after a restart changes nothing.  Because
"latest" is a maximum, merging is order-independent: late-arriving older ratings never win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ratings as R
from tessera.streaming.sources import read_parquet_stream, run_available


def upsert_current_ratings(
    spark: SparkSession, ratings_path: str, current_path: str, quarantine_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge a stream of rating events into the current-ratings table and return it.

    Invalid rows of each batch are written to a folder of their own under ``quarantine_path``.
    A table belongs to one checkpoint, whose batch ids it records.
    """
    table = R.current_table(spark, current_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        valid, rejected = R.split_valid_ratings(batch)
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        table.merge(valid, batch_id)

    events = read_parquet_stream(spark, ratings_path, max_files_per_trigger)
    query = (
        events.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_available(query)
    return table.read()


def running_film_rating_counts(
    spark: SparkSession, ratings_path: str, films: DataFrame, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``film_id, title, n_ratings``: distinct users with a valid rating, per catalogued film.

    A re-rating does not add a rating: the stream keeps each (user, film)
    once in its de-duplication state, then counts per film.
    """
    events = read_parquet_stream(spark, ratings_path, max_files_per_trigger)
    valid = events.where(F.coalesce(R.is_valid_rating(F.col("rating")), F.lit(False)))
    known = valid.join(films.select("film_id"), "film_id", "left_semi")
    counts = known.dropDuplicates(["user_id", "film_id"]).groupBy("film_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_ratings")
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    query = (
        counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_available(query)
    published = spark.read.schema("film_id bigint, n_ratings bigint").parquet(out_path)
    return published.join(films.select("film_id", "title"), "film_id").select("film_id", "title", "n_ratings")
