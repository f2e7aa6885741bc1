"""Film rating exploration: validation, merging, joins, rankings and co-rating support.

Inputs are rating events ``(user_id, film_id, rating, rated_at)`` and a film
catalogue ``(film_id, title, genres)``.  Aggregations run before joins to the
catalogue, so a film that draws a third of all ratings is reduced map-side to
one row per partition before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.timefns import utc_date
from tessera.session import shared_dir
from tessera.sources.merged import MergedTable

# Valid ratings are half stars on this closed range.
MIN_RATING = 0.5
MAX_RATING = 5.0

FILMS_SENT = 8_000_000     # to one task that counts pairs
PAIRS_AT_ONCE = 4_000_000  # counted together in one task


def is_valid_rating(rating: Column) -> Column:
    """Non-null, finite, a multiple of 0.5 and within 0.5..5.0."""
    doubled = rating * 2
    return (
        rating.isNotNull()
        & ~F.isnan(rating)
        & rating.between(MIN_RATING, MAX_RATING)
        & (doubled == F.floor(doubled))
    )


def split_valid_ratings(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) rating events; rejected rows keep every column."""
    ok = F.coalesce(is_valid_rating(F.col("rating")), F.lit(False))
    return events.where(ok), events.where(~ok)


def latest_per_key(events: DataFrame, keys: list[str]) -> DataFrame:
    """Keep, per key, the event with the latest ``rated_at`` (tie: larger rating).

    Time and half-star rating are packed into one long, time first.  Its maximum
    is a hash aggregate with a map-side step; a maximum over structs would sort.
    Ratings must be valid and ``rated_at`` not null.
    """
    packed = F.unix_micros("rated_at") * 16 + (F.col("rating") * 2).cast("long")
    return events.groupBy(*keys).agg(F.max(packed).alias("latest")).select(
        *keys, (F.col("latest").bitwiseAND(15) / 2).alias("rating"),
        F.timestamp_micros(F.shiftright("latest", 4)).alias("rated_at"),
    )


def current_ratings(events: DataFrame) -> DataFrame:
    """Each user's latest valid rating of each film: ``user_id, film_id, rating, rated_at``."""
    valid, _ = split_valid_ratings(events)
    return latest_per_key(valid, ["user_id", "film_id"])


CURRENT_SCHEMA = "user_id bigint, film_id bigint, rating double, rated_at timestamp"
HISTORY_SCHEMA = "user_id bigint, film_id bigint, rating double, valid_from timestamp, valid_to timestamp"


def current_table(spark: SparkSession, path: str) -> MergedTable:
    """The table at ``path`` of each user's latest rating of each film."""
    return MergedTable(spark, path, CURRENT_SCHEMA, lambda rows: latest_per_key(rows, ["user_id", "film_id"]))


def rating_periods(rows: DataFrame) -> DataFrame:
    """Every rating with the period it was current, from ratings with a ``valid_from``.

    A rating ends where the user's next one of that film begins, so a late one splits the period
    it falls in.  Of several at one moment the largest counts.
    """
    moments = rows.groupBy("user_id", "film_id", "valid_from").agg(F.max("rating").alias("rating"))
    following = Window.partitionBy("user_id", "film_id").orderBy("valid_from")
    return moments.select("user_id", "film_id", "rating", "valid_from", F.lead("valid_from").over(following).alias("valid_to"))


def history_table(spark: SparkSession, path: str) -> MergedTable:
    """The table at ``path`` of all ratings and their periods."""
    return MergedTable(spark, path, HISTORY_SCHEMA, rating_periods)


def as_history(valid: DataFrame) -> DataFrame:
    """Valid rating events as rows to merge into a history table."""
    return valid.select("user_id", "film_id", "rating", F.col("rated_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))


def rated_films(current: DataFrame, films: DataFrame) -> DataFrame:
    """Current ratings of catalogued films with title and genres attached."""
    return current.join(films.select("film_id", "title", "genres"), "film_id").select(
        "user_id", "film_id", "title", "genres", "rating"
    )


def film_rating_counts(current: DataFrame, films: DataFrame) -> DataFrame:
    """``film_id, title, n_ratings`` for catalogued films with a current rating."""
    counts = current.groupBy("film_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return counts.join(films.select("film_id", "title"), "film_id").select("film_id", "title", "n_ratings")


def ranked_top(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task
    keeps k rows, so nothing is fully sorted.  The window then numbers only k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_rated_films(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films with the most current ratings; ties go to the smaller id."""
    order = [F.desc("n_ratings"), F.asc("film_id")]
    return ranked_top(counts, k, order).select("rank", "film_id", "title", "n_ratings")


def film_genres(films: DataFrame) -> DataFrame:
    """One row per piece of the pipe-separated genre list: ``film_id, pos, genre``."""
    return films.select("film_id", F.posexplode(F.split("genres", r"\|", -1)).alias("pos", "genre")).select(
        "film_id", F.col("pos").cast("int").alias("pos"), "genre"
    )


def genre_film_means(current: DataFrame, films: DataFrame) -> DataFrame:
    """Mean current rating per (genre, film); a film appears once per distinct genre."""
    per_film = current.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )
    genres = films.select("film_id", "title", F.array_distinct(F.split("genres", r"\|", -1)).alias("genre_list"))
    return per_film.join(genres, "film_id").select(
        F.explode("genre_list").alias("genre"),
        "film_id",
        "title",
        "n_ratings",
        (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"),
    )


def top_rated_film_genres(means: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest (genre, film) means over all genres together."""
    order = [F.desc("mean_rating"), F.asc("film_id"), F.asc("genre")]
    return ranked_top(means, k, order).select("rank", "genre", "film_id", "title", "mean_rating")


def top_rated_per_genre(means: DataFrame, k: int = 10) -> DataFrame:
    """Within each genre, the ``k`` films with the highest mean.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so a genre with millions of films still sends only k
    rows per map task.
    """
    w = Window.partitionBy("genre").orderBy(F.desc("mean_rating"), F.asc("film_id"))
    ranked = means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "genre", F.col("rank").cast("int").alias("rank"), "film_id", "title", "mean_rating", "n_ratings"
    )


def distinct_interactions(events: DataFrame) -> DataFrame:
    """Distinct ``(film_id, user_id)`` over every event, whatever its rating."""
    return events.select("film_id", "user_id").distinct()


def first_films(films: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` smallest film ids of the catalogue."""
    return films.select("film_id").orderBy("film_id").limit(n)


# ---------------------------------------------------------------------------
# Co-rating support
# ---------------------------------------------------------------------------


def pair_support(interactions: DataFrame, films_per_task: int = 3_000, best: int | None = None) -> DataFrame:
    """Distinct co-raters per ordered film pair: ``film_a, film_b, support``.

    ``interactions`` holds distinct ``(film_id, user_id)``.  Films are dealt into groups, and each
    pair of groups is counted in one task, which gets every user's films of both groups.  So a
    film is sent once for each group at most, not once for each film that it was rated with, and
    counts are final where they are made.  A popular film or busy user is spread over many tasks.
    There are enough of them for each to count about the pairs of one user with ``films_per_task`` films.

    With ``best``, each task counts a few films at a time and keeps only that many pairs of each
    film, those with the most co-raters (ties: smaller ``film_b``).  A film's ``best`` pairs of
    all are among them.  Pairs then take no room, so tasks are made by the films sent to them.
    """
    spark = interactions.sparkSession
    shared_dir(spark)
    # An explicit number of partitions: the input is small in bytes but explodes into pairs.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    seen = interactions.where("user_id is not null and film_id is not null").select("user_id", "film_id")
    seen = seen.repartition(n, "user_id").checkpoint()
    if best:
        n_groups = max(math.ceil(math.sqrt(2 * n)), math.ceil(2 * seen.count() / FILMS_SENT))
        dealt = _deal_pairs(seen, n, n_groups, n_groups * (n_groups + 1) // 2)
        return dealt.select("apart", "low", "high").mapInArrow(_count_best(best), "film_a bigint, film_b bigint, support bigint")
    size = F.count(F.lit(1)).cast("double")
    n_pairs = seen.groupBy("user_id").agg((size * size / 2).alias("pairs")).agg(F.sum("pairs")).first()[0] or 0
    n_tasks = max(n, math.ceil(n_pairs / (films_per_task**2 / 2)))
    dealt = _deal_pairs(seen, n, math.ceil(2 * math.sqrt(n_tasks)), n_tasks)  # two pairs of groups for each task
    pairs = dealt.select("task", "apart", "high", F.explode("low").alias("low")).select("task", "apart", "low", F.explode("high").alias("high"))
    counted = pairs.where("apart or low < high").groupBy("task", "low", "high").agg(F.count(F.lit(1)).alias("support"))
    # Support is symmetric: each pair is counted once and then given in both orders.
    low, high = F.col("low"), F.col("high")
    orders = F.array(*[F.struct(x.alias("film_a"), y.alias("film_b")) for x, y in ((low, high), (high, low))])
    return counted.select(F.explode(orders).alias("pair"), "support").select("pair.film_a", "pair.film_b", "support")


def _deal_pairs(seen: DataFrame, n: int, n_groups: int, n_tasks: int) -> DataFrame:
    """``task, apart, low, high``: each user's films of two groups, or twice those of one group if not ``apart``."""
    group = F.pmod(F.xxhash64("film_id"), F.lit(n_groups)).cast("int").alias("group")
    lists = seen.repartition(n, "user_id").groupBy("user_id", group).agg(F.collect_list("film_id").alias("films"))
    users = lists.groupBy("user_id").agg(F.collect_list(F.struct("group", "films")).alias("groups"))
    both = users.select("groups", F.explode("groups").alias("a")).select("a", F.explode("groups").alias("b")).where("a.group <= b.group")
    place = (F.col("b.group") * (F.col("b.group") + 1) / 2 + F.col("a.group")).cast("int") % n_tasks
    return both.select(
        place.alias("task"), (F.col("a.group") < F.col("b.group")).alias("apart"), F.col("a.films").alias("low"), F.col("b.films").alias("high")
    ).repartitionById(n_tasks, "task")


def _count_best(best: int):
    """Counts the pairs between the films of a task's rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        films, partners = [], []
        for rows in batches:
            apart = rows.filter(rows["apart"])
            films += [rows["low"], apart["high"]]
            partners += [rows["high"], apart["low"]]
        if films:
            sides = [pa.chunked_array(lists).combine_chunks() for lists in (films, partners)]
            ids, sizes = [s.flatten().to_numpy() for s in sides], [s.value_lengths().to_numpy() for s in sides]
            del films, partners, sides
            for found in best_partners(*ids, *sizes, best):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["film_a", "film_b", "support"])

    return count


def best_partners(
    films: np.ndarray, partners: np.ndarray, n_films: np.ndarray, n_partners: np.ndarray, best: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Films, partners and counts of the ``best`` most frequent partners of each film (ties: smaller id).

    Both sides are lists laid end to end, with their lengths; a film meets all partners in the list
    of the same place.  Whole films are counted together, about ``PAIRS_AT_ONCE`` pairs at a time.
    """
    names, partner = np.unique(partners, return_inverse=True)
    row = np.repeat(np.arange(len(n_films)), n_films)
    order = np.argsort(films, kind="stable")
    films, row = films[order], row[order]
    begin, so_far = np.cumsum(n_partners) - n_partners, np.cumsum(n_partners[row], dtype=np.int64)
    at = 0
    while at < len(films):
        end = np.searchsorted(so_far, (so_far[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")
        if end < len(films):
            end = max(np.searchsorted(films, films[end]), np.searchsorted(films, films[at], "right"))
        here, film = np.unique(films[at:end], return_inverse=True)
        size = n_partners[row[at:end]]
        place = np.repeat(begin[row[at:end]] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        pairs = np.repeat(film * len(names), size) + partner[place]
        pairs.sort()
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        support = np.diff(first, append=len(pairs))
        film, other = np.divmod(pairs[first], len(names))
        other = names[other]
        # Of the partners met once, only the first ones of a film can be among its best.
        once = np.cumsum((support == 1) & (other != here[film]))
        before = np.concatenate([[0], once])[np.searchsorted(film, np.arange(len(here)))]
        kept = np.flatnonzero((other != here[film]) & ((support > 1) | (once - before[film] <= best)))
        kept = kept[np.lexsort((-support[kept], film[kept]))]
        kept = kept[np.arange(len(kept)) - np.searchsorted(film[kept], film[kept]) < best]
        yield here[film[kept]], other[kept], support[kept]
        at = end


def co_raters(interactions: DataFrame, film_ids: DataFrame) -> DataFrame:
    """Every (film_a, film_b, user) where the user interacted with both films.

    ``film_ids`` must be a small, bounded set (such as the first hundred
    films); each user then contributes at most ``n * (n - 1)`` rows.
    """
    chosen = interactions.join(F.broadcast(film_ids.select("film_id")), "film_id", "left_semi")
    a = chosen.select(F.col("film_id").alias("film_a"), "user_id")
    b = chosen.select(F.col("film_id").alias("film_b"), "user_id")
    return a.join(b, "user_id").where(F.col("film_a") != F.col("film_b")).select("film_a", "film_b", "user_id")


def restrict_to_films(interactions: DataFrame, film_ids: DataFrame) -> DataFrame:
    """Interactions on a bounded set of films (broadcast semi-join)."""
    return interactions.join(F.broadcast(film_ids.select("film_id")), "film_id", "left_semi")


def user_rating_stats(current: DataFrame, films: DataFrame) -> DataFrame:
    """Per user: count, mean, first and last rating time, and how many rated films are catalogued."""
    known = films.select("film_id", F.lit(1).alias("known"))
    flagged = current.join(known, "film_id", "left")
    return flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
        F.count("known").alias("n_films_known"),
    )


def monthly_genre_ratings(current: DataFrame, films: DataFrame) -> DataFrame:
    """Count and mean of current ratings per (genre, UTC calendar month)."""
    from tessera.functions.timefns import utc_month_start

    per_film_month = current.groupBy("film_id", utc_month_start(F.col("rated_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    genres = films.select("film_id", F.array_distinct(F.split("genres", r"\|", -1)).alias("genre_list"))
    exploded = per_film_month.join(genres, "film_id").select(F.explode("genre_list").alias("genre"), "month", "n", "s")
    return exploded.groupBy("genre", "month").agg(
        F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("mean_rating")
    )


def approx_film_medians(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median rating per film (``percentile_approx``, relative rank error 1/accuracy)."""
    return current.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_est"),
    )


def approx_genre_raters(current: DataFrame, films: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct raters per genre (HyperLogLog++ with relative error ``rsd``)."""
    genres = films.select("film_id", F.array_distinct(F.split("genres", r"\|", -1)).alias("genre_list"))
    per_genre = current.select("film_id", "user_id").join(genres, "film_id").select(
        F.explode("genre_list").alias("genre"), "user_id"
    )
    return per_genre.groupBy("genre").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("n_raters_est"))


def rater_retention(events: DataFrame) -> DataFrame:
    """How many users still rate films months after their first rating.

    Returns ``cohort, months_since, n_raters, n_active, share``: users are grouped by the UTC
    month of their first valid rating, and every month up to the last one with any rating has
    a row.  Events without a time or a user are skipped.

    A user is first reduced to a set of months, so someone with many ratings stays one small row.
    """
    valid, _ = split_valid_ratings(events.where("rated_at is not null and user_id is not null"))
    month = F.trunc(utc_date(F.col("rated_at")), "month")
    months = valid.groupBy("user_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy(
        "cohort", "month"
    ).count()
    # From here on there is at most one row for each pair of months.
    last = F.max("month").over(Window.partitionBy())
    counts = active.withColumn("last", last).groupBy("cohort", "last").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias("counts")
    )
    calendar = F.sequence("cohort", "last", F.expr("interval 1 month"))
    complete = counts.select("cohort", "counts", F.posexplode(calendar).alias("months_since", "month"))
    return complete.select(
        "cohort", "months_since", F.try_element_at("counts", "cohort").alias("n_raters"),
        F.coalesce(F.try_element_at("counts", "month"), F.lit(0)).cast("long").alias("n_active"),
    ).withColumn("share", F.col("n_active") / F.col("n_raters"))


def similar_films(support: DataFrame, k: int = 10) -> DataFrame:
    """For each film, the ``k`` films sharing the most co-raters (ties: smaller id).

    ``support`` may leave out pairs that are not among a film's ``k`` best, as from
    ``pair_support`` with ``best``; sorting all pairs would take much more room.
    """
    w = Window.partitionBy("film_a").orderBy(F.desc("support"), F.asc("film_b"))
    ranked = support.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("film_a").alias("film_id"), F.col("rank").cast("int").alias("rank"),
        F.col("film_b").alias("similar_film_id"), "support",
    )


def rater_genre_affinity(current: DataFrame, films: DataFrame) -> DataFrame:
    """Per (user, genre): count, mean and the mean minus the user's overall mean.

    Ratings are first reduced per (user, film) pair's genres and summed per
    (user, genre), so a user with thousands of ratings contributes one row per
    genre to the final join with the user means.
    """
    genres = films.select("film_id", F.array_distinct(F.split("genres", r"\|", -1)).alias("genre_list"))
    per_genre = (
        current.select("user_id", "film_id", "rating")
        .join(genres, "film_id")
        .select("user_id", F.explode("genre_list").alias("genre"), "rating")
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )
    known = current.join(films.select("film_id"), "film_id", "left_semi")
    user_mean = known.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    return per_genre.join(user_mean, "user_id").select(
        "user_id", "genre", "n_ratings", "mean_rating", (F.col("mean_rating") - F.col("user_mean")).alias("affinity")
    )
