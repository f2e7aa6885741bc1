"""Small cases for the operators that judge, mask, format and count texts.

All texts, numbers and chat turns are made up for these tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import chat, pii, quality, token_counts, url_rules
from tessera.llm.tokenizing import Encoder, tokenizer_json

ODD_PARTS = ["'", "'s", "'re", "'r", "l", " ", "  ", "\n", "\t", "\n\n", "é", "²", "日本", "!", "..", "<|endoftext|>", "12", "the", "_", "\x1c", "\u0301", "\xa0"]


def odd_texts(n: int) -> list[str]:
    chosen = random.Random(5)
    return ["".join(chosen.choices(ODD_PARTS, k=chosen.randint(1, 10))) for _ in range(n)]


def test_prefix_counts_equal_encoding_every_prefix():
    counts = token_counts.PrefixCounts(tokenizer_json("byte_bpe_50k.json"))
    library = Encoder(tokenizer_json("byte_bpe_50k.json")).compute
    for text in odd_texts(300):
        steps = counts.steps(text)
        for n in range(len(text) + 1):
            assert token_counts.tokens_in_prefix(steps.tobytes(), n) == len(library(text[:n])) // 4, (text, n)
    assert token_counts.longest_prefix(np.array([1, 1, -1, 1, 1]), 1) == 3


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_the_library(name):
    encoder = Encoder(tokenizer_json(name))
    assert encoder.encode(None) == b""
    for text in odd_texts(1000):
        assert encoder.encode(text) == encoder.compute(text), text


def test_spans_are_confirmed_and_scored():
    found = lambda text: [(k, text[a:b]) for k, a, b, _ in pii.find_spans(text)]
    assert found("a@b@c.de, x@y") == [("email", "b@c.de")]
    assert found("1.2.3.4.5 and 1.2.3.999") == [("ip", "1.2.3.4")]
    assert found("4111 1111 1111 1111 or 4111 1111 1111 1112") == [("card", "4111 1111 1111 1111")]
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in found("GB82 WEST 1234 5698 7654 32")
    assert found("SSN 123-45-6789") == [("ssn", "123-45-6789")] and found("code 123-45-6789") == []
    assert found("") == [] and pii.find_spans(None) == []
    assert pii.mask("to x@y.org!") == "to <EMAIL>!" and pii.mask(None) is None
    assert pii.find_spans("a" * 200_000 + "7" * 200_000) == []  # long runs stay fast


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_spans_equal_a_plain_search():
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    parts = ["a", "é", "@", "@b.c", ".", "-", " ", "  ", "+", "+1", "(", ")", "7", "12", "300", "1.2.3", "4111 1111", "1111", "٣", "\n", "_"]
    r, seen = random.Random(8), Counter()
    for _ in range(20_000):
        text = "".join(r.choices(parts, k=r.randint(1, 14)))
        want = {(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0])}
        assert {(k, a, b) for k, a, b, _ in pii.find_spans(text) if k in kinds} == want, text
        seen.update(k for k, _, _ in want)
    assert min(seen[k] for k in kinds) > 20


def test_account_numbers_end_where_their_country_says():
    found = lambda text: [text[a:b] for k, a, b, _ in pii.find_spans(text) if k == "iban"]
    british, german = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    assert found(f"IBAN {british} BIC WESTGB2L") == [british]
    assert found(f"{german} BIC COBADEFFXXX, {german} 2024") == [german] * 2
    assert found(f"DE12 {british} {german} OK") == [british, german]
    assert found(f"{german[:-1]}1 BIC COBADEFFXXX") == found(f"{german}7") == []
    assert pii.mask(f"{british} BIC WESTGB2L") == "<IBAN> BIC WESTGB2L"


def test_chat_round_trip(spark):
    rows = [
        (1, 1, "assistant", "second </s>"), (1, 0, "user", "[INST] <\\|end|> [\\/INST]"), (1, 2, "assistant", None),
        (2, None, None, "<|end|><|start|>x"), (2, None, None, "<|end|><|start|>x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = chat.format_conversations(turns)
    read = {r[0]: [tuple(t) for t in r[1]] for r in out.select("conv_id", chat.read_turns(out.formatted)).collect()}
    assert read[1] == [("user", "[INST] <\\|end|> [\\/INST]"), ("assistant", "second </s>"), ("assistant", "")]
    assert read[2] == [("", "<|end|><|start|>x")] * 2
    text = {r[0]: r[1:] for r in out.select("conv_id", "formatted", chat.loss_text(out.segments)).collect()}
    assert text[1][0].count(chat.START) == 2 and text[1][1] == "second </s>"
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_url_rules(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.b.com/x/y?q"), (2, "http://b.com"), (3, None), (4, "b.com/x/"), (5, "x://b.com/x/yz"), (5, "x://b.com/x/yz")],
        "page_id long, url string",
    )
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("b.com", "/x/", "block"), ("b.com", "/x/yz", "allow"), (None, "/", "block")],
        "host string, path string, verdict string",
    )
    got = sorted((r.page_id, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules, "none").collect())
    assert got == [(1, "b.com/x/", "block"), (2, None, "none"), (3, None, "none"), (4, None, "none")] + [(5, "b.com/x/yz", "allow")] * 2
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_text_counts_equal_a_plain_count(spark):
    r, texts = random.Random(9), [None, "", " \n\t", "\x0b\x0c"]
    for _ in range(300):
        alphabet = r.choices(["a", "b", "cé", "#1", "$", "<|x", "日本", "\xa0", "&%"], k=r.randint(1, 6))
        texts.append("".join(r.choice(alphabet) + r.choice([" ", " ", "\n", "\t ", "\r\n", "\x1c"]) for _ in range(r.randint(1, 40))))
    want = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)})
        want[i] = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            repeated, len(words) < 10 or 100 * repeated > 20 * len(words),
        )
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = quality.text_counts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    assert {row[0]: tuple(row[1:]) for row in counted.collect()} == want


def test_boilerplate_lines(spark):
    own = lambda i: " ".join(chr(97 + i % 26) + chr(97 + i // 26) + chr(97 + k) for k in range(12))
    common = "all rights reserved by the owners of this fine page and its many friends since then"
    rows = [(i, "s", f"{own(i)}\n{common.upper() if i % 2 else common}") for i in range(40)]
    rows += [(100, "s", f"{common}\nok"), (101, "s", None), (102, None, ""), *[(200 + i, "s", own(99)) for i in range(30)]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    judged = {r.doc_id: r for r in quality.judge_documents(docs).withColumn(
        "clean", quality.without_boilerplate(docs.text, quality.F.col("removed"))).collect()}
    assert judged[3].clean == own(3) and not judged[100].kept
    assert all(judged[200 + i].kept for i in range(30))  # copies are no boilerplate
    assert not judged[101].kept and not judged[102].kept and judged[101].n_words == 0
    assert quality.judge_documents(docs.limit(0)).count() == 0


def test_template_lines_count_once_per_text(spark):
    own = lambda i: " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(12))
    template = "\n".join(f"{a}{b} menu" for a in "abc" for b in "xyz")
    rows = [(i, "s", f"{template}\n{own(i)}{' ' + own(300 + i) if i % 2 else ''}") for i in range(30)]
    rows += [(100 + i, "s", own(100 + i)) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    judged = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert all(len(judged[i].removed or []) == 9 for i in range(30))
    assert all(judged[i].kept == (i % 2 == 1) for i in range(30))  # 24 of 42 words are left, or 12 of 30
    assert all(judged[100 + i].kept and judged[100 + i].removed is None for i in range(100))


def test_boilerplate_table_grows_with_sources_only(spark):
    rows = [(i, f"s{i % 2}", f"the same line everywhere\n{chr(97 + i % 26)} {chr(97 + i // 26)} own") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = quality.boilerplate(docs).collect()
    assert sorted((r.source, len(r.boilerplate)) for r in found) == [("s0", 1), ("s1", 1)]
