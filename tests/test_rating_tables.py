"""Tables that ratings are merged into: any order, any batches and any stop give the same rows."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.operators import ratings as R
from tessera.plans import films
from tessera.sources import merged
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def events(spark):
    r = random.Random(4)
    rows = [(r.randint(1, 4), r.randint(1, 3), r.randint(1, 10) / 2, datetime(2024, 1, 1) + timedelta(days=r.randint(0, 9))) for _ in range(120)]
    return rows, "user_id long, film_id long, rating double, rated_at timestamp"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    history = films.rating_history(spark, tables_dir)
    assert_same(history, duck(tables_dir), films.RATING_HISTORY_SQL)
    still_open = history.where("valid_to is null").select("user_id", "film_id", "rating", F.col("valid_from").alias("rated_at"))
    assert sorted(still_open.collect()) == sorted(films.current(spark, tables_dir).collect())


def test_batches_and_order_do_not_matter(spark, events, scratch):
    rows, schema = events
    want_now = sorted(R.latest_per_key(spark.createDataFrame(rows, schema), ["user_id", "film_id"]).collect())
    want_then = sorted(R.rating_periods(R.as_history(spark.createDataFrame(rows, schema))).collect(), key=str)
    shuffled = random.Random(5).sample(rows, len(rows))
    now, then = R.current_table(spark, f"{scratch}/now"), R.history_table(spark, f"{scratch}/then")
    assert now.read().count() == 0
    for b in range(11):  # more batches than a table keeps apart
        part = spark.createDataFrame(shuffled[b::11] + shuffled[:2], schema)
        now.merge(part, b)
        then.merge(R.as_history(part), b)
    assert sorted(now.read().collect()) == want_now and sorted(then.read().collect(), key=str) == want_then
    assert len(now.last_commit().folders) <= merged.MAX_FOLDERS
    now.merge(spark.createDataFrame([(1, 1, 5.0, datetime(2030, 1, 1))], schema), 10)  # a batch id that was merged before
    assert sorted(now.read().collect()) == want_now


def test_a_stop_before_the_commit_changes_nothing(spark, events, scratch, monkeypatch):
    rows, schema = events
    table = R.current_table(spark, f"{scratch}/stopped")
    table.merge(spark.createDataFrame(rows[:60], schema), 0)
    before = sorted(table.read().collect())

    def stop(*_):
        raise RuntimeError("stopped")

    second = spark.createDataFrame(rows[60:], schema)
    with monkeypatch.context() as m:  # made-up stop between the rows and their commit
        m.setattr(spark, "createDataFrame", stop)
        with pytest.raises(RuntimeError):
            table.merge(second, 1)
    assert sorted(table.read().collect()) == before
    table.merge(second, 1)
    want = R.latest_per_key(spark.createDataFrame(rows, schema), ["user_id", "film_id"])
    assert sorted(table.read().collect()) == sorted(want.collect())
