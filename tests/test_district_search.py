"""Nearest districts, coverage and trends against brute force, and districts of very different sizes."""

from __future__ import annotations

import math
import os
import time

import numpy as np
import pandas as pd
import pytest

from tessera.operators import spatial as S

SQUARE = "POLYGON (({0} {1}, {2} {1}, {2} {3}, {0} {3}, {0} {1}))"


def squares(spark, corners):
    """Districts from (left, bottom, width)."""
    wkt = [(i, SQUARE.format(x, y, x + w, y + w)) for i, (x, y, w) in enumerate(corners)]
    return S.parse_districts(spark.createDataFrame(wkt, "line_no long, wkt string"))[0]


def test_far_and_unusable_locations(spark):
    polygons = squares(spark, [(0, 0, 1), (1, 0, 1), (500, 0, 1)])
    rows = [(1.0, 0.5), (3.0, 0.5), (1e9, 0.0), (-1e300, 5.0), (math.nan, 0.0), (0.0, math.inf)]
    points = spark.createDataFrame([(x, y, 1) for x, y in rows], "x double, y double, weight long")
    got = {str(r.x) + str(r.y): (r.district_id, r.distance) for r in S.nearest_districts(points, polygons).collect()}
    assert got == {
        "1.00.5": (0, 0.0), "3.00.5": (1, 1.0), "1000000000.00.0": (2, 1e9 - 501), "-1e+3005.0": (0, 1e300),
        "nan0.0": (None, None), "0.0inf": (None, None),
    }
    nowhere = S.nearest_districts(points, polygons.limit(0)).collect()
    assert len(nowhere) == 6 and all(r.district_id is None and r.distance is None for r in nowhere)
    assert S.nearest_districts(points.limit(0), polygons).count() == 0


def test_infinite_coordinates_are_rejected(spark):
    wkt = [(0, SQUARE.format(0, 0, 1, 1)), (1, SQUARE.format("1e999", 0, 2, 1)), (2, SQUARE.format(0, "NaN", 1, 1))]
    valid, rejected = S.parse_districts(spark.createDataFrame(wkt, "line_no long, wkt string"))
    assert [r.district_id for r in valid.collect()] == [0] and rejected.count() == 2


@pytest.mark.parametrize("strategy", list(S.STRATEGIES))
def test_one_district_much_wider_than_the_others(spark, strategy):
    polygons = squares(spark, [(20 * i, 3 * i, 10) for i in range(50)] + [(-100, -100, 3000)])
    points = spark.createDataFrame([(x + 0.5, y + 0.5, 1) for x in range(0, 1000, 9) for y in range(0, 200, 9)], "x double, y double, weight long")
    start = time.monotonic()
    got = {(r.x, r.y, r.district_id) for r in S.point_district_matches(points, polygons, strategy).collect()}
    assert time.monotonic() - start < 30
    want = {(r.x, r.y, i) for r in points.collect() for i in range(50) if 20 * i < r.x < 20 * i + 10 and 3 * i < r.y < 3 * i + 10}
    assert got == want | {(r.x, r.y, 50) for r in points.collect()}


def test_hot_spots_without_differences(spark):
    polygons = squares(spark, [(0, 0, 10), (10, 0, 10), (50, 0, 10), (70, 0, 0.1)])
    density = S.district_post_density(spark.createDataFrame([], "district_id long, n_posts long"), S.district_areas(polygons))
    got = sorted(tuple(r) for r in S.district_hot_spots(density, polygons).collect())
    assert got == [(0, 1, 0.0, None), (1, 1, 0.0, None), (2, 0, 0.0, None)]
    assert S.district_hot_spots(density.limit(0), polygons).count() == 0


def test_nearest_search_settles_each_location_in_its_row(spark, monkeypatch):
    polygons = squares(spark, [(0, 0, 4), (9, 0, 4), (18, 0, 4)])
    points = spark.createDataFrame([(5.0, 1.0), (8.0, 1.0), (6.5, 2.0), (90.0, 0.0)], "x double, y double")
    runs = S.edge_runs(polygons)
    for most in (S.MAX_BROADCAST_EDGES, 0):
        monkeypatch.setattr(S, "MAX_BROADCAST_EDGES", most)
        near = S.nearest_within(points, runs, 10.0)
        assert "Window" not in near._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, near.collect())) == [(5.0, 1.0, 1.0, 0), (6.5, 2.0, 2.5, 0), (8.0, 1.0, 1.0, 1)]
