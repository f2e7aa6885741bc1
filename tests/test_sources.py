"""Readers and writers: round trips through files the tests write themselves."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tessera.operators import cluster as C
from tessera.operators import spatial as S
from tessera.sources import files


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_message_files_keep_every_line(spark, scratch):
    # Invented messages for the test.
    spam = _write(os.path.join(scratch, "spam_testing.txt"), "Win £750 now\nWin £750 now\n\nCall 0800\n")
    ham = _write(os.path.join(scratch, "nospam_training.txt"), "see you at 5\nWin £750 now\n")
    corpus = files.read_message_files(spark, {spam: (1.0, False), ham: (0.0, True)})
    rows = corpus.collect()
    assert len(rows) == 6
    assert sum(r.body == "Win £750 now" for r in rows) == 3
    assert {(r.file_name, r.label, r.is_train) for r in rows} == {
        ("spam_testing.txt", 1.0, False), ("nospam_training.txt", 0.0, True)
    }


def test_numbered_lines_points_and_wkt(spark, scratch):
    wkt = _write(os.path.join(scratch, "zones.wkt"), "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))\nLINESTRING (0 0, 1 1)\n"
                 "POLYGON ((5 5, 6 5, 6 6, 5 6, 5 5))\n")
    lines = files.read_wkt_lines(spark, wkt)
    assert [(r.line_no, r.wkt[:4]) for r in lines.orderBy("line_no").collect()] == [(0, "POLY"), (1, "LINE"), (2, "POLY")]
    polygons, rejected = S.parse_districts(lines)
    assert [r.district_id for r in polygons.collect()] == [0, 2] and [r.line_no for r in rejected.collect()] == [1]
    pts = _write(os.path.join(scratch, "pts.txt"), "1,1\n1,1\n5.5, 5.5\nbad,2\n")
    points = S.weighted_points(files.read_points(spark, pts))
    counts = S.posts_per_district(S.point_district_matches(points, polygons))
    assert {r.district_id: r.n_posts for r in counts.collect()} == {0: 2, 2: 1}


def test_lines_are_numbered_over_files_and_blocks(spark, scratch):
    texts = {"b.txt": [f"b{i}" for i in range(500)], "a.txt": [f"a{i}" * (i % 7) for i in range(3000)], "c.txt": [], "d.txt": ["end"]}
    for name, lines in texts.items():
        _write(os.path.join(scratch, name), "".join(f"{line}\n" for line in lines))
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        numbered = files.read_numbered_lines(spark, scratch)
        assert numbered.select(F.spark_partition_id()).distinct().count() > 1
        got = [tuple(r) for r in numbered.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    assert got == list(enumerate(line for name in sorted(texts) for line in texts[name]))
