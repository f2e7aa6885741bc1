"""Streaming queries: the final result equals the batch query, also across a restart.

Each test writes an input table as several files in row order, streams the
first files, stops, adds the rest and resumes from the same checkpoint.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest
from tessera.plans import films
from tessera.sources import tables
from tessera.streaming import ratings as SR
from tests.oracle import normalize


def _split_files(tables_dir: str, name: str, folder: str, parts: int = 4) -> list[str]:
    df = pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, chunk in enumerate(range(0, len(df), -(-len(df) // parts))):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        df.iloc[chunk : chunk + -(-len(df) // parts)].to_parquet(path, index=False)
        paths.append(path)
    return paths


def _staged(tables_dir, name, scratch):
    """Two source folders: the first half of the files, then all of them."""
    full = os.path.join(scratch, f"{name}_all")
    paths = _split_files(tables_dir, name, full)
    live = os.path.join(scratch, f"{name}_live")
    os.makedirs(live)
    return paths, live


def _feed(paths, live, upto):
    for p in paths[:upto]:
        target = os.path.join(live, os.path.basename(p))
        if not os.path.exists(target):
            with open(p, "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())


def _same(a, b, places=6):
    assert normalize(a.collect(), places) == normalize(b.collect(), places)


@pytest.fixture
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_film_rating_counts_resume(spark, odd, scratch):
    paths, live = _staged(odd, "film_ratings", scratch)
    catalogue = tables.films(spark, odd)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _feed(paths, live, 3)
    SR.running_film_rating_counts(spark, live, catalogue, out, ck, max_files_per_trigger=1)
    _feed(paths, live, len(paths))
    final = SR.running_film_rating_counts(spark, live, catalogue, out, ck, max_files_per_trigger=1)
    _same(final, films.film_rating_counts(spark, odd))
