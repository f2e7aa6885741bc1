"""Results that must not depend on fixed limits: long numbers of ties, digits or scores."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from tessera.functions.hashing import term_buckets
from tessera.operators.cluster import split_pixel_lines
from tessera.operators.ratings import current_ratings, pair_support
from tessera.operators.spatial import parse_districts


def test_pixel_fields_are_matched_whole(spark):
    lines = spark.createDataFrame([(0, "0012,255"), (1, "1\n,3"), (2, "0256,1"), (3, "00000000000000000007,0")], "row_no long, line string")
    valid, rejected = split_pixel_lines(lines, dims=2)
    assert sorted((r.row_no, r.pixels) for r in valid.collect()) == [(0, [12.0, 255.0]), (3, [7.0, 0.0])]
    assert sorted(r.row_no for r in rejected.collect()) == [1, 2]


def test_current_ratings_are_a_hash_aggregate(spark):
    events = spark.sql("""
        SELECT * FROM VALUES (1L, 2L, 3.5D, TIMESTAMP '2020-01-01 00:00:00.000001'), (1L, 2L, 5.0D, TIMESTAMP '2020-01-01 00:00:00.000001'),
                             (1L, 2L, 0.5D, TIMESTAMP '1969-12-31 23:59:59.999999') AS t(user_id, film_id, rating, rated_at)
    """)
    current = current_ratings(events)
    assert "SortAggregate" not in current._jdf.queryExecution().toString()
    row = current.select("rating", F.unix_micros("rated_at").alias("at")).first()
    assert (row["rating"], row["at"]) == (5.0, 1577836800000001)


def test_district_lines_must_be_complete(spark):
    ring, hole = "(0 0, 9 0, 9 9, 0 9, 0 0)", "(1 1, 2 1, 2 2, 1 2, 1 1)"
    good = [f"POLYGON ({ring}, {hole})", f" MultiPolygon ( ( {ring} ,{hole} ), ({ring}) ) "]
    broken = [  # made up: lines that were cut off or damaged
        f"POLYGON ({ring}, (1 1, 2 1, 2", f"POLYGON ({ring}", f"POLYGON ({ring}) x", f"MULTIPOLYGON ({ring})",
        f"MULTIPOLYGON (({ring}), ({ring})", f"POLYGON ({ring} {hole})", f"POLYGON (({ring}))",
    ]
    long_ring = "(" + ", ".join(["0 0", *(f"{i} 1" for i in range(50_000)), "0 0"]) + ")"
    lines = spark.createDataFrame(list(enumerate([*good, f"POLYGON ({long_ring})", *broken, None])), "line_no long, wkt string")
    valid, rejected = parse_districts(lines)
    assert sorted((r.district_id, r.n_parts) for r in valid.collect()) == [(0, 1), (1, 2), (2, 1)]
    assert sorted(r.line_no for r in rejected.collect()) == list(range(3, 11))


def test_pair_support_gives_both_orders(spark):
    seen = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (1, 8), (2, 8)], "film_id long, user_id long")
    got = {(r.film_a, r.film_b): r.support for r in pair_support(seen, films_per_task=2).collect()}
    assert got == {(1, 2): 2, (2, 1): 2, (1, 3): 1, (3, 1): 1, (2, 3): 1, (3, 2): 1}


def test_pairs_are_counted_where_they_are_made(spark):
    seen = spark.createDataFrame([(f, u) for u in range(5) for f in range(u, 20)], "film_id long, user_id long")
    plan = pair_support(seen)._jdf.queryExecution().executedPlan().toString()
    assert -1 < plan.index("partial_count(1)") < plan.index("Exchange")


def test_term_buckets_are_those_of_the_feature_stage(spark):
    terms = ["", "a", "free!", "naïve", "日本語", "x" * 100, "normalizedurl"]
    stage = HashingTF(numFeatures=262144)
    assert term_buckets(terms, 262144).tolist() == [stage.indexOf(t) for t in terms]
