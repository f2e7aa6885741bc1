"""District queries: a hand-worked fixture, a numpy brute force and the stated laws."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import spatial as S

FIXTURE_WKT = [
    "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))",
    "POLYGON ((4 0, 8 0, 8 4, 6 2, 4 4, 4 0))",
    "  polygon((3 3,5 3,5 5,3 5,3 3))\t",
    "MULTIPOLYGON (((10 10, 11 10, 11 11, 10 11, 10 10)), ((12 10, 13 10, 13 11, 12 11, 12 10)))",
    "POLYGON ((20 20, 21 20, 21 21, 20 20))",
    "POLYGON EMPTY",
    "LINESTRING (0 0, 1 1)",
    "POLYGON ((0 0, 1 0, 1 1, 0 1))",
]
# (x, y, copies): weights, hole, shared edge, vertex, overlap, ray through a vertex,
# concave notch, both parts of a multipolygon and the gap between them.
FIXTURE_POINTS = [
    (0.5, 0.5, 3), (1.5, 1.5, 1), (4.0, 2.0, 1), (0.0, 0.0, 1), (3.5, 3.5, 1),
    (5.0, 2.0, 1), (6.0, 3.0, 1), (10.5, 10.5, 1), (12.5, 10.5, 1), (11.5, 10.5, 1),
]
FIXTURE_COUNTS = {0: 4, 1: 1, 2: 1, 3: 2}


def _fixture(spark):
    lines = spark.createDataFrame(list(enumerate(FIXTURE_WKT)), "line_no long, wkt string")
    rows = [(x, y, None) for x, y, n in FIXTURE_POINTS for _ in range(n)] + [(None, 1.0, None)]
    posts = spark.createDataFrame(rows, "x double, y double, posted_at timestamp")
    return lines, posts


@pytest.mark.parametrize("strategy", list(S.STRATEGIES))
def test_fixture_counts(spark, strategy):
    lines, posts = _fixture(spark)
    polygons, rejected = S.parse_districts(lines)
    assert sorted(r.line_no for r in rejected.collect()) == [5, 6, 7]
    counts = S.posts_per_district(S.point_district_matches(S.weighted_points(posts), polygons, strategy))
    assert {r.district_id: r.n_posts for r in counts.collect()} == FIXTURE_COUNTS


def test_fixture_unmatched_and_areas(spark):
    lines, posts = _fixture(spark)
    polygons, _ = S.parse_districts(lines)
    un = {(r.x, r.y): (r.weight, r.on_boundary) for r in S.unmatched_posts(S.weighted_points(posts), polygons).collect()}
    assert un == {
        (1.5, 1.5): (1, False), (4.0, 2.0): (1, True), (0.0, 0.0): (1, True),
        (6.0, 3.0): (1, False), (11.5, 10.5): (1, False),
    }
    areas = {r.district_id: (r.n_parts, r.n_vertices, r.area) for r in S.district_areas(polygons).collect()}
    assert areas == {0: (1, 10, 15.0), 1: (1, 6, 12.0), 2: (1, 5, 4.0), 3: (2, 10, 2.0), 4: (1, 4, 0.5)}


# ---------------------------------------------------------------------------
# Brute force on the generated tables
# ---------------------------------------------------------------------------


def _parse(wkt: str):
    text = wkt.strip()
    kind = re.match(r"[A-Za-z]*", text).group(0).upper()
    rings, starts = [], []
    for m in re.finditer(r"(\(?)\s*\(([^()]*)\)", text):
        verts = []
        for v in m.group(2).split(","):
            f = v.split()
            if len(f) != 2:
                return None
            try:
                verts.append((float(f[0]), float(f[1])))
            except ValueError:
                return None
        rings.append(verts)
        starts.append(m.group(1) == "(")
    if kind not in ("POLYGON", "MULTIPOLYGON") or not rings or not starts[0]:
        return None
    if any(len(r) < 4 or r[0] != r[-1] for r in rings):
        return None
    return rings, starts


def _brute_force(tables_dir: str):
    districts = pd.read_parquet(os.path.join(tables_dir, "districts.parquet"))
    posts = pd.read_parquet(os.path.join(tables_dir, "geo_posts.parquet"))
    pts = posts.dropna(subset=["x", "y"]).groupby(["x", "y"]).size().rename("weight").reset_index()
    px, py = pts.x.to_numpy(), pts.y.to_numpy()
    inside, on_any = {}, np.zeros(len(pts), dtype=bool)
    for line_no, wkt in zip(districts.line_no, districts.wkt):
        parsed = _parse(wkt)
        if parsed is None:
            continue
        rings, _ = parsed
        crossings = np.zeros(len(pts), dtype=np.int64)
        on = np.zeros(len(pts), dtype=bool)
        for ring in rings:
            r = np.asarray(ring)
            for (ax, ay), (bx, by) in zip(r[:-1], r[1:]):
                c = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
                on |= (c == 0) & (px >= min(ax, bx)) & (px <= max(ax, bx)) & (py >= min(ay, by)) & (py <= max(ay, by))
                crossings += ((ay > py) != (by > py)) & ((c > 0) == (by > ay))
        hit = ~on & (crossings % 2 == 1)
        on_any |= on
        inside[line_no] = hit
    return pts, inside, on_any


@pytest.fixture(scope="module")
def brute(data_root):
    tables_dir = os.path.join(data_root, "odd")
    return tables_dir, _brute_force(tables_dir)
