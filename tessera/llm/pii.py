"""Personal data: patterns propose spans, checks confirm them, nearby words adjust a score.

E-mail addresses, IPv4 addresses, card numbers and international phone numbers
are always reported once their own check passes.  Bank account numbers, social
security numbers and access tokens are reported if their score, with the words in
front of them, reaches ``MIN_SCORE``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "iban", "ssn", "token"]
SPANS_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType()),
]))
MIN_SCORE = 0.5
CONTEXT_CHARS = 40

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs and the look-behinds keep long runs of digits or letters linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")  # its start
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+")

# Characters of an account number by country: the ISO 13616 registry, then countries that use the form without an entry.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()} | {country: length for length, countries in {
    25: "AO CV GW MZ", 26: "DZ IR", 27: "CF CG CM GA GQ KM MG TD", 28: "BF BJ CI MA ML NE SN TG",
}.items() for country in countries.split()}
IBAN_REST = {n: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(IBAN_LENGTHS.values())}

# Words that make a kind likelier when they stand just before a span.
CONTEXT = {
    "email": re.compile(r"mail|contact", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax", re.I),
    "iban": re.compile(r"iban|bank|account|konto|cuenta|compte", re.I),
    "ssn": re.compile(r"ssn|social security", re.I),
    "token": re.compile(r"(?:token|secret|password|passwd|api[_ -]?key|access[_ -]?key)\W*$", re.I),
}
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.3, "token": 0.2}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """The check of ISO 13616: moved country code, letters as 10 to 35, remainder 1."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, ``@`` and dotted domain, found from each ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while domain and start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers of the length their country prescribes, whatever words or numbers follow."""
    done = 0
    for m in IBAN.finditer(text):
        if m.start() >= done and m[1] in IBAN_LENGTHS:
            rest = IBAN_REST[IBAN_LENGTHS[m[1]]].match(text, m.end())
            if rest and mod_97((m[0] + rest[0]).replace(" ", "")):
                done = rest.end()
                yield m.start(), done


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern matches and whose check passes, by kind and then start."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 13 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in accounts(text):
        yield "iban", start, end
    for m in SSN.finditer(text):
        yield "ssn", *m.span()
    for m in TOKEN.finditer(text):
        if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]):
            yield "token", *m.span()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Scored spans of one text in code points, end exclusive; none for a null text."""
    found = []
    for kind, start, end in proposals(text or ""):
        before = text[max(0, start - CONTEXT_CHARS) : start]
        score = SCORES[kind] + (0.5 if CONTEXT[kind].search(before) else 0.0)
        if score >= MIN_SCORE:
            found.append((kind, start, end, min(score, 1.0)))
    return found


@F.pandas_udf(SPANS_TYPE)
def personal_spans(text: pd.Series) -> pd.Series:
    """Spans of every text, ordered by kind as in ``KINDS`` and then by start."""
    return text.map(lambda t: [dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t)],)


def mask(text: str | None) -> str | None:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text:
        return text
    pieces, done = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            pieces += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join(pieces) + text[done:]


@F.pandas_udf(T.StringType())
def masked(text: pd.Series) -> pd.Series:
    return text.map(mask)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to every row of ``docs``; a null or empty text has none.

    A column of ``docs`` named ``spans`` is replaced.
    """
    return docs.withColumn("spans", personal_spans("text"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``base_sha256`` is the digest of the spans of the first four kinds alone.
    """
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = find_personal_data(docs).select("doc_id", "spans")
    base = KINDS[:4]

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[number(kind) for kind in base],
        F.sha2(places(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )
