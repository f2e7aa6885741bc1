"""Runnable film-rating queries over a folder of input tables.

Each function takes ``(spark, tables_dir)``, reads ``film_ratings`` and
``films`` from that folder and returns a DataFrame.  The ``*_SQL`` constants
state the same results in plain SQL over views named after the tables; the
tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ratings as R
from tessera.session import fresh_path, work_path
from tessera.sources import tables
from tessera.sources.sinks import write_csv, write_quarantine, write_single_csv


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.current_ratings(tables.film_ratings(spark, tables_dir))


def current_ratings(
    spark: SparkSession, tables_dir: str, quarantine_path: str | None = None, table_path: str | None = None
) -> DataFrame:
    """Latest valid rating per (user, film); invalid events are written to quarantine.

    The events are merged into the table at ``table_path``, by default a new one.
    """
    valid, rejected = R.split_valid_ratings(tables.film_ratings(spark, tables_dir))
    write_quarantine(rejected, quarantine_path or work_path(spark, "quarantine", "film_ratings"))
    table = R.current_table(spark, table_path or fresh_path(spark, "merged", "current_ratings"))
    table.merge(valid)
    return table.read()


def rating_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Every valid rating with the period it was current, merged into the table at ``table_path``, by default a new one."""
    valid, _ = R.split_valid_ratings(tables.film_ratings(spark, tables_dir))
    table = R.history_table(spark, table_path or fresh_path(spark, "merged", "rating_history"))
    table.merge(R.as_history(valid))
    return table.read()


def rated_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rated_films(current(spark, tables_dir), tables.films(spark, tables_dir))


def film_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.film_rating_counts(current(spark, tables_dir), tables.films(spark, tables_dir))


def most_rated_films(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The ten most-rated films; their titles are also written as one headerless CSV file."""
    top = R.most_rated_films(film_rating_counts(spark, tables_dir))
    write_single_csv(top, out_path or work_path(spark, "reports", "most_rated_films"), order_by=["rank"], columns=["title"])
    return top


def film_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.film_genres(tables.films(spark, tables_dir))


def genre_film_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.genre_film_means(current(spark, tables_dir), tables.films(spark, tables_dir))


def top_rated_film_genres(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The ten best (genre, film) means; (title, genre) rows are also written as a CSV folder."""
    top = R.top_rated_film_genres(genre_film_means(spark, tables_dir))
    write_csv(top.orderBy("rank").select("title", "genre"), out_path or work_path(spark, "reports", "top_rated_film_genres"))
    return top


def top_rated_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_rated_per_genre(genre_film_means(spark, tables_dir))


def distinct_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_interactions(tables.film_ratings(spark, tables_dir))


def first_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.first_films(tables.films(spark, tables_dir))


def film_pair_support(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Co-rater support for ordered pairs of the hundred smallest film ids, also written as a CSV folder."""
    chosen = R.first_films(tables.films(spark, tables_dir))
    interactions = R.restrict_to_films(distinct_interactions(spark, tables_dir), chosen)
    support = R.pair_support(interactions)
    write_csv(support, out_path or work_path(spark, "reports", "film_pair_support"))
    return support


def co_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    chosen = R.first_films(tables.films(spark, tables_dir))
    return R.co_raters(distinct_interactions(spark, tables_dir), chosen)


def film_pair_support_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-rater support for every ordered pair of films that share a user."""
    return R.pair_support(distinct_interactions(spark, tables_dir))


def similar_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's ten strongest co-rated neighbours over the whole catalogue."""
    return R.similar_films(R.pair_support(distinct_interactions(spark, tables_dir), best=10), k=10)


def rater_genre_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more (or less) each user likes each genre than their own average, over catalogued films."""
    return R.rater_genre_affinity(current(spark, tables_dir), tables.films(spark, tables_dir))


def rater_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of users who still rate films, by the month they began and the months since."""
    return R.rater_retention(tables.film_ratings(spark, tables_dir))


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.user_rating_stats(current(spark, tables_dir), tables.films(spark, tables_dir))


def monthly_genre_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_genre_ratings(current(spark, tables_dir), tables.films(spark, tables_dir))


def approx_film_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_film_medians(current(spark, tables_dir))


def approx_genre_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_genre_raters(current(spark, tables_dir), tables.films(spark, tables_dir))


# ---------------------------------------------------------------------------
# Expected results stated in SQL (DuckDB dialect, views named after the tables)
# ---------------------------------------------------------------------------

CURRENT_RATINGS_CTE = """
current_ratings AS (
  SELECT user_id, film_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, film_id
                                 ORDER BY rated_at DESC, rating DESC) AS rn
    FROM film_ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating)
      AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
  ) WHERE rn = 1
)"""

CURRENT_RATINGS_SQL = f"WITH {CURRENT_RATINGS_CTE} SELECT * FROM current_ratings"

RATING_HISTORY_SQL = """
WITH moments AS (
  SELECT user_id, film_id, max(rating) AS rating, rated_at AS valid_from FROM film_ratings
  WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2) GROUP BY user_id, film_id, rated_at)
SELECT *, lead(valid_from) OVER (PARTITION BY user_id, film_id ORDER BY valid_from) AS valid_to FROM moments"""

RATED_FILMS_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT c.user_id, c.film_id, f.title, f.genres, c.rating
FROM current_ratings c JOIN films f USING (film_id)"""

FILM_RATING_COUNTS_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT c.film_id, f.title, count(*) AS n_ratings
FROM current_ratings c JOIN films f USING (film_id)
GROUP BY c.film_id, f.title"""

MOST_RATED_FILMS_SQL = f"""WITH {CURRENT_RATINGS_CTE},
counts AS (
  SELECT c.film_id, f.title, count(*) AS n_ratings
  FROM current_ratings c JOIN films f USING (film_id) GROUP BY c.film_id, f.title)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, film_id) AS INTEGER) AS rank,
       film_id, title, n_ratings
FROM counts ORDER BY n_ratings DESC, film_id LIMIT 10"""

FILM_GENRES_SQL = """
SELECT film_id, CAST(pos - 1 AS INTEGER) AS pos, genre
FROM (SELECT film_id, unnest(string_split(genres, '|')) AS genre,
             generate_subscripts(string_split(genres, '|'), 1) AS pos FROM films)"""

GENRE_FILM_MEANS_CTE = f"""{CURRENT_RATINGS_CTE},
film_stats AS (SELECT film_id, count(*) AS n_ratings, avg(rating) AS mean_rating
               FROM current_ratings GROUP BY film_id),
film_genre AS (SELECT DISTINCT film_id, title, unnest(string_split(genres, '|')) AS genre FROM films),
genre_film_means AS (
  SELECT g.genre, g.film_id, g.title, s.n_ratings, s.mean_rating
  FROM film_genre g JOIN film_stats s USING (film_id))"""

GENRE_FILM_MEANS_SQL = f"WITH {GENRE_FILM_MEANS_CTE} SELECT * FROM genre_film_means"

TOP_RATED_FILM_GENRES_SQL = f"""WITH {GENRE_FILM_MEANS_CTE}
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, film_id, genre) AS INTEGER) AS rank,
       genre, film_id, title, mean_rating
FROM genre_film_means ORDER BY mean_rating DESC, film_id, genre LIMIT 10"""

TOP_RATED_PER_GENRE_SQL = f"""WITH {GENRE_FILM_MEANS_CTE}
SELECT genre, CAST(rank AS INTEGER) AS rank, film_id, title, mean_rating, n_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, film_id) AS rank
  FROM genre_film_means) WHERE rank <= 10"""

DISTINCT_INTERACTIONS_SQL = "SELECT DISTINCT film_id, user_id FROM film_ratings"

FIRST_FILMS_SQL = "SELECT film_id FROM films ORDER BY film_id LIMIT 100"

_FIRST_INTERACTIONS_CTE = """
first_films AS (SELECT film_id FROM films ORDER BY film_id LIMIT 100),
inter AS (SELECT DISTINCT film_id, user_id FROM film_ratings
          WHERE film_id IN (SELECT film_id FROM first_films))"""

CO_RATERS_SQL = f"""WITH {_FIRST_INTERACTIONS_CTE}
SELECT a.film_id AS film_a, b.film_id AS film_b, a.user_id
FROM inter a JOIN inter b ON a.user_id = b.user_id AND a.film_id <> b.film_id"""

FILM_PAIR_SUPPORT_SQL = f"""WITH {_FIRST_INTERACTIONS_CTE}
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS support
FROM inter a JOIN inter b ON a.user_id = b.user_id AND a.film_id <> b.film_id
GROUP BY 1, 2"""

FILM_PAIR_SUPPORT_ALL_SQL = """WITH inter AS (SELECT DISTINCT film_id, user_id FROM film_ratings)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS support
FROM inter a JOIN inter b ON a.user_id = b.user_id AND a.film_id <> b.film_id
GROUP BY 1, 2"""

SIMILAR_FILMS_SQL = f"""WITH support AS ({FILM_PAIR_SUPPORT_ALL_SQL})
SELECT film_a AS film_id, CAST(rank AS INTEGER) AS rank, film_b AS similar_film_id, support FROM (
  SELECT *, row_number() OVER (PARTITION BY film_a ORDER BY support DESC, film_b) AS rank FROM support)
WHERE rank <= 10"""

RATER_GENRE_AFFINITY_SQL = f"""WITH {CURRENT_RATINGS_CTE},
known AS (SELECT c.* FROM current_ratings c JOIN films f USING (film_id)),
film_genre AS (SELECT DISTINCT film_id, unnest(string_split(genres, '|')) AS genre FROM films),
per_genre AS (SELECT k.user_id, g.genre, count(*) AS n_ratings, avg(k.rating) AS mean_rating
              FROM known k JOIN film_genre g USING (film_id) GROUP BY 1, 2),
user_mean AS (SELECT user_id, avg(rating) AS user_mean FROM known GROUP BY user_id)
SELECT p.user_id, p.genre, p.n_ratings, p.mean_rating, p.mean_rating - u.user_mean AS affinity
FROM per_genre p JOIN user_mean u USING (user_id)"""

USER_RATING_STATS_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       min(rated_at) AS first_at, max(rated_at) AS last_at,
       count(f.film_id) AS n_films_known
FROM current_ratings c LEFT JOIN films f USING (film_id)
GROUP BY user_id"""

MONTHLY_GENRE_RATINGS_SQL = f"""WITH {CURRENT_RATINGS_CTE},
film_genre AS (SELECT DISTINCT film_id, unnest(string_split(genres, '|')) AS genre FROM films)
SELECT g.genre, date_trunc('month', c.rated_at) AS month, count(*) AS n_ratings, avg(c.rating) AS mean_rating
FROM current_ratings c JOIN film_genre g USING (film_id)
GROUP BY 1, 2"""

RATER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month FROM film_ratings
  WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)),
cohorts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS n_raters FROM cohorts GROUP BY cohort),
calendar AS (
  SELECT cohort, n_raters, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sizes),
counts AS (SELECT cohort, month, count(*) AS n FROM active JOIN cohorts USING (user_id) GROUP BY cohort, month)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, n_raters,
       coalesce(n, 0) AS n_active, coalesce(n, 0) / n_raters AS share
FROM calendar LEFT JOIN counts USING (cohort, month)"""

EXPECTED_SQL = {
    "rater_retention": RATER_RETENTION_SQL,
    "current_ratings": CURRENT_RATINGS_SQL,
    "rated_films": RATED_FILMS_SQL,
    "film_rating_counts": FILM_RATING_COUNTS_SQL,
    "most_rated_films": MOST_RATED_FILMS_SQL,
    "film_genres": FILM_GENRES_SQL,
    "genre_film_means": GENRE_FILM_MEANS_SQL,
    "top_rated_film_genres": TOP_RATED_FILM_GENRES_SQL,
    "top_rated_per_genre": TOP_RATED_PER_GENRE_SQL,
    "distinct_interactions": DISTINCT_INTERACTIONS_SQL,
    "first_films": FIRST_FILMS_SQL,
    "co_raters": CO_RATERS_SQL,
    "film_pair_support": FILM_PAIR_SUPPORT_SQL,
    "film_pair_support_all": FILM_PAIR_SUPPORT_ALL_SQL,
    "user_rating_stats": USER_RATING_STATS_SQL,
    "monthly_genre_ratings": MONTHLY_GENRE_RATINGS_SQL,
    "similar_films": SIMILAR_FILMS_SQL,
    "rater_genre_affinity": RATER_GENRE_AFFINITY_SQL,
}
