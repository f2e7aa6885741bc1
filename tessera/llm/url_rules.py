"""URL filters: allow and block rules over hosts and path prefixes.

Every URL is expanded into host suffixes x path folders, as far as any rule
reaches.  Expressions meet rules in an equi-join on a short hash prefix; the full
digest and the rule's whole path then confirm the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8  # 32 bits of the digest


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    rest = _after_scheme(url)
    return F.regexp_extract(F.regexp_replace(rest, r"\A[^/?#]*", ""), r"\A[^?#]*", 0)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)\A(.*/)?", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has (host, path, verdict).  A rule fits its host and all subdomains
    if the URL's path starts with the rule's.  The longest rule wins; among equally
    long ones the longer host, then ``block``.  URLs that no rule fits get a null
    ``rule`` and the verdict ``default``.

    A null URL or one without ``://`` has an empty host and path.  Rows of
    ``rules`` with a null or an empty host are ignored, a null rule path counts as
    empty.  All rows of ``pages`` stay, repeated ones too; columns of ``pages``
    named like the added ones are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    rules = rules.where("host <> ''").select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
    )
    keyed_rules = rules.withColumn("digest", _digest(F.col("rule_host"), _folder(F.col("rule_path"))))
    keyed_rules = keyed_rules.withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    reach = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))).alias("labels"),
        F.max(F.size(F.split("rule_path", "/"))).alias("folders"),
    ).first()
    labels, folders = reach["labels"] or 0, reach["folders"] or 0

    # Each distinct address is looked up once, however many pages repeat it.
    addresses = pages.where("host <> ''").select("host", "path").distinct()
    suffixes = F.expr(f"transform(sequence(1, {max(labels, 1)}), n -> substring_index(host, '.', -n))")
    prefixes = F.expr(
        f"transform(sequence(0, {max(folders, 1) - 1}),"
        " n -> if(n = 0, '', concat(substring_index(path, '/', n), '/')))"
    )
    expanded = (
        addresses.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
        .withColumn("prefix", F.explode(F.array_distinct(prefixes)))
        .withColumn("own_digest", _digest(F.col("suffix"), F.col("prefix")))
        .withColumn("short", F.substring("own_digest", 1, PREFIX_DIGITS))
    )
    fits = expanded.join(keyed_rules, "short").where(
        (F.col("own_digest") == F.col("digest")) & F.expr("startswith(path, rule_path)")
    )
    rule = F.concat("rule_host", "rule_path")
    best = fits.groupBy("host", "path").agg(F.max(F.struct(
        F.length(rule), F.length("rule_host"), F.col("rule_verdict") == "block",
        rule.alias("rule"), F.col("rule_verdict").alias("verdict"),
    )).alias("best"))
    # Written, so that the join has no aggregate on either side and can split an address with very many pages.
    best = written(best, "rule_matches")
    return pages.join(best, ["host", "path"], "left").select(
        *[pages[c] for c in pages.columns],
        best["best"]["rule"].alias("rule"), F.coalesce(best["best"]["verdict"], F.lit(default)).alias("verdict"),
    )


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)
