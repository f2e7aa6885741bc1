"""Quality rules: per-document counts and lines that repeat across documents.

Lines are hashed after normalization.  For every source the distinct documents
that hold a line are counted; lines above the limit are boilerplate and are
removed, and a document that loses most of its words with them is rejected.
Everything runs as Spark expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import written
from tessera.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5          # words per window when looking for repeats
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# A line is boilerplate when it is in over this share of its source's documents, and in at least this many.
LINE_SHARE = 0.02
LINE_DOCUMENTS = 10
MIN_WORDS_LEFT_PERCENT = 50


def words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur at least twice."""
    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.when(F.size(h) < WINDOW, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(*[h[i + k] for k in range(WINDOW)]))
        )

    def covered(starts: Column) -> Column:
        """Words under windows that begin at the sorted ``starts``."""
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda acc, s: F.struct(
                (s + WINDOW).alias("end"), (acc["n"] + F.least(F.lit(WINDOW), s + WINDOW - acc["end"])).alias("n")
            ),
            lambda acc: acc["n"],
        )

    def count(w: Column) -> Column:
        # Sorting by hash puts equal windows side by side; most texts have none.
        placed = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(placed, lambda p: F.filter(p, lambda x, k: (
            (k > 0) & (F.get(p, k - 1)["h"] == x["h"])) | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False))
        ))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(
            covered(F.sort_array(F.transform(repeated, lambda x: x["i"])))
        )

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(windows(h), count))


def text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that the fixed rules use, and ``base_failed``, to ``docs``.

    A null text has no words: all counts are 0 and the rules fail it.
    """
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    text = F.coalesce("text", F.lit(""))
    return (
        docs.withColumn("words", words(text))
        .withColumn("worded_lines", F.filter(F.split(text, "\n"), has_word))
        .withColumns({
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("worded_lines") - F.size(F.array_distinct("worded_lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("words")).cast("long"),
        })
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
            100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
        ))
        .drop("words", "worded_lines")
    )


def line_hash(line: Column) -> Column:
    """Hash of a line without case, outer spaces and the values of its digits."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(F.trim(line)), SPACE, " "), "[0-9]", "0"))


def boilerplate(docs: DataFrame) -> DataFrame:
    """``source, boilerplate``: the hashes of the boilerplate lines of every source that has any.

    Exact copies of a text count once for a line, so that a text posted a thousand times is
    not mistaken for boilerplate.  Texts that differ at all count each: a filled-in template
    can't be told from an edited copy.  A source has at most 1 / ``LINE_SHARE`` times as many
    boilerplate lines as a text of it has lines on average, however many texts there are.
    """
    worded = F.filter(F.split("text", "\n"), lambda l: l.rlike(r"[^\x20\x09-\x0D]"))
    texts = written(
        docs.where(F.col("text").isNotNull())
        .select(
            F.coalesce("source", F.lit("")).alias("source"), text_key().alias("text_key"),
            F.array_distinct(F.transform(worded, line_hash)).alias("lines"),
        )
        .dropDuplicates(["source", "text_key"]),
        "lines",
    )
    # Every row is a text of its own, so its distinct lines can be counted without comparing texts.
    spread = texts.select("source", F.explode("lines").alias("line")).groupBy("source", "line").agg(
        F.count("*").alias("n_documents")
    )
    sizes = texts.groupBy("source").agg(F.count("*").alias("n_source"))
    common = spread.where(F.col("n_documents") >= LINE_DOCUMENTS).join(sizes, "source").where(
        F.col("n_documents") > LINE_SHARE * F.col("n_source")
    )
    return common.groupBy("source").agg(F.collect_list("line").alias("boilerplate"))


def text_key() -> Column:
    return F.struct(F.xxhash64("text"), F.length("text")).cast("struct<h:bigint,n:int>")


def lost_lines(text: Column, boilerplate: Column) -> Column:
    """Struct ``removed, n_words``: which boilerplate a text has, and the words of those lines; null without any."""
    def lost(lines: Column, hashes: Column, found: Column) -> Column:
        gone = F.filter(lines, lambda l, i: F.array_contains(found, F.get(hashes, i)))
        n_words = F.aggregate(gone, F.lit(0), lambda n, l: n + F.size(words(l)))
        return F.when(F.size(found) > 0, F.struct(found.alias("removed"), n_words.alias("n_words")))

    return F.when(boilerplate.isNotNull() & text.isNotNull(), _let(F.split(text, "\n"), lambda lines: _let(
        F.transform(lines, line_hash), lambda hashes: _let(
            F.array_intersect(hashes, boilerplate), lambda found: lost(lines, hashes, found)
        )
    )))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Add counts, ``base_failed``, ``removed`` (boilerplate line hashes) and ``kept`` to every row.

    ``kept`` is false if the fixed rules fail the text, or if less than half of its
    words are left once boilerplate lines are gone.  A null or empty text is never
    kept, a null source is a source of its own.  Repeated rows get equal verdicts.
    Columns of ``docs`` named like the added ones are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "removed", "kept"]
    kept = [c for c in docs.columns if c not in added]
    # The other columns travel in one struct, where their names meet no others.
    others = F.struct(F.lit(0).alias("filler"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(kept) if c not in ("source", "text")])
    rows = docs.select(others.alias("others"), "source", "text")
    # Written, so that the join knows how small the table is and sends it to the texts, not the texts over the network.
    common = written(boilerplate(rows), "boilerplate").withColumnRenamed("source", "common_source")
    marked = rows.join(common, F.coalesce("source", F.lit("")) == F.col("common_source"), "left")
    counted = text_counts(marked.select("others", "source", "text", lost_lines(F.col("text"), F.col("boilerplate")).alias("lost")))
    counted = counted.withColumns({"removed": F.col("lost.removed"), "n_removed_words": F.col("lost.n_words")})
    left = F.col("n_words") - F.coalesce("n_removed_words", F.lit(0))
    judged = counted.withColumn("kept", ~F.col("base_failed") & (100 * left >= MIN_WORDS_LEFT_PERCENT * F.col("n_words")))
    return judged.select(
        *[c if c in ("source", "text") else F.col(f"others.c{i}").alias(c) for i, c in enumerate(kept)], *added
    )


def without_boilerplate(text: Column, removed: Column) -> Column:
    """``text`` without the lines whose hash is in ``removed``."""
    lines = F.filter(F.split(text, "\n"), lambda l: ~F.array_contains(removed, line_hash(l)))
    return F.when(removed.isNull(), text).otherwise(F.array_join(lines, "\n"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"])
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it many times inside ``body``."""
    return F.transform(F.array(value), body)[0]
