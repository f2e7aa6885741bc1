"""Film queries against their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tessera.plans import films as P
from tests.oracle import assert_same, duck

EXACT = [
    "rated_films",
    "film_rating_counts",
    "most_rated_films",
    "film_genres",
    "genre_film_means",
    "top_rated_film_genres",
    "top_rated_per_genre",
    "distinct_interactions",
    "first_films",
    "co_raters",
    "film_pair_support",
    "film_pair_support_all",
    "user_rating_stats",
    "monthly_genre_ratings",
    "rater_genre_affinity",
    "rater_retention",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_matches_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    df = getattr(P, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), P.EXPECTED_SQL[name])


def test_current_ratings_quarantine(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    qpath = os.path.join(scratch, "quarantine")
    df = P.current_ratings(spark, tables_dir, quarantine_path=qpath)
    con = duck(tables_dir)
    assert_same(df, con, P.CURRENT_RATINGS_SQL)
    rejected = spark.read.parquet(qpath)
    total = con.execute("SELECT count(*) FROM film_ratings").fetchall()[0][0]
    valid = con.execute(
        "SELECT count(*) FROM film_ratings WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)"
    ).fetchall()[0][0]
    assert rejected.count() == total - valid > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_films(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    assert_same(P.similar_films(spark, tables_dir), duck(tables_dir), P.SIMILAR_FILMS_SQL)


def test_report_files(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.01")
    titles_path = os.path.join(scratch, "titles")
    top = P.most_rated_films(spark, tables_dir, out_path=titles_path).orderBy("rank").collect()
    files = [f for f in os.listdir(titles_path) if f.startswith("part-")]
    assert len(files) == 1
    assert [r[0] for r in spark.read.csv(titles_path).collect()] == [r.title for r in top]
    genres_path = os.path.join(scratch, "genres")
    P.top_rated_film_genres(spark, tables_dir, out_path=genres_path)
    assert spark.read.csv(genres_path).count() == 10
    pairs_path = os.path.join(scratch, "pairs")
    support = P.film_pair_support(spark, tables_dir, out_path=pairs_path)
    read = spark.read.schema("film_a long, film_b long, support long").csv(pairs_path)
    assert sorted(read.collect()) == sorted(support.collect())


def test_pair_support_splits_heavy_users(spark):
    from collections import Counter
    from itertools import permutations

    from tessera.operators import ratings as R

    # Invented interactions: user 1 rates 40 films, others a few; a small split size forces salting.
    rows = [(f, 1) for f in range(40)] + [(3, 2), (5, 2), (7, 2), (3, 3), (39, 3), (5, 3)]
    inter = spark.createDataFrame(rows, "film_id long, user_id long")
    want = Counter()
    by_user = {}
    for f, u in rows:
        by_user.setdefault(u, []).append(f)
    for films in by_user.values():
        want.update(permutations(films, 2))
    for size in (7, 10_000):
        got = {(r.film_a, r.film_b): r.support for r in R.pair_support(inter, films_per_task=size).collect()}
        assert got == dict(want)


def _current_pandas(tables_dir: str):
    import numpy as np
    import pandas as pd

    r = pd.read_parquet(os.path.join(tables_dir, "film_ratings.parquet"))
    ok = r.rating.notna() & ~np.isnan(r.rating) & r.rating.between(0.5, 5.0) & (r.rating * 2 == np.floor(r.rating * 2))
    r = r[ok].sort_values(["user_id", "film_id", "rated_at", "rating"])
    return r.groupby(["user_id", "film_id"]).tail(1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_film_medians_within_rank_error(spark, data_root, folder):
    import math

    tables_dir = os.path.join(data_root, folder)
    cur = _current_pandas(tables_dir)
    got = {r.film_id: r for r in P.approx_film_medians(spark, tables_dir).collect()}
    assert got.keys() == set(cur.film_id)
    for film_id, ratings in cur.groupby("film_id").rating:
        values = sorted(ratings)
        n = len(values)
        assert got[film_id].n_ratings == n
        target, slack = math.ceil(n / 2), 0.01 * n + 1
        positions = [i + 1 for i, v in enumerate(values) if v == got[film_id].median_est]
        assert any(abs(p - target) <= slack for p in positions)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_genre_raters_within_five_percent(spark, data_root, folder):
    import pandas as pd

    tables_dir = os.path.join(data_root, folder)
    cur = _current_pandas(tables_dir)
    films_pd = pd.read_parquet(os.path.join(tables_dir, "films.parquet"))
    genres = films_pd.assign(genre=films_pd.genres.str.split("|", regex=False)).explode("genre")[["film_id", "genre"]]
    exact = cur.merge(genres.drop_duplicates(), on="film_id").groupby("genre").user_id.nunique()
    got = {r.genre: r.n_raters_est for r in P.approx_genre_raters(spark, tables_dir).collect()}
    assert got.keys() == set(exact.index)
    for genre, n in exact.items():
        assert abs(got[genre] - n) <= 0.05 * n


def test_best_pairs_of_every_film(spark, monkeypatch):
    from collections import Counter
    from itertools import permutations

    from tessera.operators import ratings as R

    rows = sorted({(u * f % 37 * 1_000_000_007, u) for u in range(60) for f in range(u % 9 + 1)})
    by_user = {}
    for film, user in rows:
        by_user.setdefault(user, []).append(film)
    support = Counter(pair for films in by_user.values() for pair in permutations(films, 2))
    order = sorted(support, key=lambda p: (p[0], -support[p], p[1]))
    want = [(*p, support[p]) for i, p in enumerate(order) if i < 3 or order[i - 3][0] != p[0]]
    seen = spark.createDataFrame(rows, "film_id long, user_id long")
    pairs = R.pair_support(seen, best=3)
    assert pairs.count() < len(support)  # most pairs stay in the tasks that count them
    found = R.similar_films(pairs, k=3).orderBy("film_id", "rank").collect()
    assert [(r.film_id, r.similar_film_id, r.support) for r in found] == want
    monkeypatch.setattr(R, "PAIRS_AT_ONCE", 5)
    lists = [np.array(films) for films in by_user.values()]
    ids, sizes = np.concatenate(lists), np.array([len(films) for films in lists])
    assert [tuple(map(int, r)) for part in R.best_partners(ids, ids, sizes, sizes, 3) for r in zip(*part)] == want
