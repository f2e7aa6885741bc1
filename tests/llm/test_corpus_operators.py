"""Operators that compare documents, against brute force over small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import near_duplicate_removal
from tessera.llm import decontamination, minhash, ngram_join, packing, repeated_bytes, similar_groups, suffix_array, token_files
from tessera.llm.tokenizing import Encoder, tokenizer_json


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    """Texts with exact and near copies, shared passages, nulls and empty ones."""
    r = random.Random(3)
    words = ["".join(r.choices("abcdéfgh", k=r.randint(2, 7))) for _ in range(400)]
    passage = " ".join(r.choices(words, k=30))
    texts: list[str | None] = [None, "", " \n", "One", "one", "a b", "b a"]
    for _ in range(60):
        base = r.choices(words, k=r.randint(20, 150))
        texts.append(" ".join(base))
        for _ in range(r.randint(0, 4)):
            near = [r.choice(words) if r.random() < 0.02 else w for w in base]
            texts.append(" ".join(near) + (f" {passage} end" if r.random() < 0.3 else ""))
    r.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def components(rows, size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Set size and component of every document, by comparing all pairs."""
    sets, component = {}, {i: i for i, _ in rows}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, rows, size, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs, size, percent / 100).collect()}
    assert got == components(rows, size, percent)


def test_large_groups_are_compared_in_blocks(docs, rows, monkeypatch):
    monkeypatch.setattr(similar_groups, "BLOCK", 4)
    monkeypatch.setattr(similar_groups, "HUB", 2)
    monkeypatch.setattr(ngram_join, "SMALL_GROUP", 3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs, 3, "0.5").collect()}
    assert got == components(rows, 3, 50)


@pytest.mark.parametrize("size, percent, small_group", [(3, 85, 64), (5, 80, 64), (3, 85, 2)])
def test_minhash_duplicates(docs, rows, monkeypatch, size, percent, small_group):
    monkeypatch.setattr(minhash, "SMALL_GROUP", small_group)
    monkeypatch.setattr(similar_groups, "BLOCK", 2 * small_group)
    got = minhash.minhash_duplicates(docs, size, percent / 100).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(rows, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert minhash.minhash_duplicates(docs.limit(0)).count() == 0


def test_minima_agree_as_often_as_sets():
    r = np.random.default_rng(1)
    a, b = r.integers(0, 2**63, (2, 300)).astype(np.uint64)
    shared = [np.concatenate([a, b[:30]]), np.concatenate([a, b[30:60]])]
    lows = minhash.minima(shared * 2)
    assert (lows[:2] == lows[2:]).all() and abs((lows[0] == lows[1]).mean() - 300 / 360) < 0.1


def test_one_row_per_group_stays_when_ids_repeat(spark):
    copied, unique, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(5, copied), (5, copied), (7, unique), (7, f"{copied} end"), (3, f"{other} end"), (9, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted((r.doc_id, r.text) for r in near_duplicate_removal(spark, docs, "").collect())
    assert kept == [(3, f"{other} end"), (5, copied), (7, unique)]


def test_repeated_bytes(docs, rows):
    seen: set[bytes] = set()
    want = {}
    for i, text in rows:
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        want[i] = bytes(b for k, b in enumerate(data) if k not in gone)
        seen.update(strings)
    got = {r.doc_id: r for r in repeated_bytes.remove_repeats(docs).collect()}
    assert {i: bytes(r.kept) for i, r in got.items()} == want
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.removed) for r in got.values())
    assert repeated_bytes.remove_repeats(docs.limit(0)).count() == 0


def test_suffix_array_orders_all_suffixes():
    r = np.random.default_rng(4)
    for _ in range(100):
        text = np.tile(r.integers(97, 97 + r.integers(1, 4), r.integers(1, 40)).astype(np.uint8), r.integers(1, 4))
        data = text.tobytes()
        got = suffix_array.suffix_array(text, suffix_array.eight_bytes(text), len(text) + 8)
        assert got.tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_edited_passages_are_found(spark):
    r = random.Random(6)
    passage = " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(25))
    edited = passage[:40] + "Z" + passage[41:90] + passage[92:]
    other = " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(200))
    docs = spark.createDataFrame([(1, f"{other} {edited} tail"), (2, other), (3, None), (4, passage.upper())], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, "short")], "item_id long, text string")
    found = sorted(tuple(x) for x in decontamination.find_passages(docs, benchmark).collect())
    assert [(f[0], f[1], f[4]) for f in found] == [(1, 7, 3), (4, 7, 0)] and found[1][2:4] == (0, len(passage))
    assert sorted(x.doc_id for x in decontamination.drop_contaminated(docs, benchmark).collect()) == [2, 3]
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


def fewest_edits(passage: str, text: str) -> int:
    """Edits between ``passage`` and the part of ``text`` that is most like it."""
    costs = [0] * (len(text) + 1)
    for i, c in enumerate(passage):
        row = [i + 1]
        for j, d in enumerate(text):
            row.append(min(costs[j] + (c != d), costs[j + 1] + 1, row[j] + 1))
        costs = row
    return min(costs)


def test_passages_in_repetitive_texts():
    r = random.Random(1)
    for letters in ["-", "-a", "ab", "abcd ", "abcdefgh |-"] * 20:
        passage = "".join(r.choices(letters, k=9)) * 9
        passage = passage[: r.randint(20, 80)].strip() + "."
        near = "".join(r.choice("xyz") if r.random() < 0.05 else c for c in passage if r.random() > 0.02)
        text = "".join(r.choices(letters, k=r.randint(0, 80))) + near + "".join(r.choices(letters, k=r.randint(0, 80)))
        index = decontamination.Passages((5,), (passage,))
        found = decontamination.search(index, [passage[:9], text])
        assert {f[0] for f in found} == ({1} if fewest_edits(passage, text) <= index.edits[0] else set())


def test_text_that_ends_in_a_rule_is_no_match():
    table = "| name | size |\n|" + "-" * 60 + "|\n| a | 1 | and the rest of the table"
    assert decontamination.search(decontamination.Passages((1,), (table,)), ["a heading\n" + "-" * 60]) == []


def test_short_passages_are_found_as_whole_words():
    index = decontamination.Passages((1, 2), ("A short one", "b"))
    assert decontamination.search(index, ["a short\none, a short ones", "bb b."]) == [(0, 1, 0, 11, 0), (1, 2, 3, 4, 0)]


def test_packing_is_gapless_and_tight(docs, rows):
    pieces = packing.token_pieces(docs, tokenizer_json("byte_bpe_50k.json"), capacity=128)
    packed = packing.pack(pieces, capacity=128).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (ends - packed.length == packed.offset).all() and ends.max() <= 128
    assert packed.sequence_id.nunique() <= 1.03 * -(-packed.length.sum() // 128)
    assert sorted(packed.doc_id.unique()) == [i for i, _ in rows]


@pytest.mark.parametrize("id_bytes", [4, 2])
def test_pieces_hold_the_ids_of_the_library(docs, rows, id_bytes):
    spec = tokenizer_json("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    pieces = packing.token_pieces(docs, spec, capacity=128, id_bytes=id_bytes).toPandas().sort_values(["doc_id", "piece"])
    pieces["ids"] = [np.frombuffer(ids, f"<u{id_bytes}").tolist() for ids in pieces.ids]
    assert (pieces.ids.map(len) == pieces.length).all() and pieces[pieces.piece > 0].length.eq(128).all()
    assert (pieces.groupby("doc_id").length.cumsum() - pieces.length == pieces.start).all()
    got = pieces.groupby("doc_id").ids.sum().to_dict()
    assert got == {i: library.encode(text or "", add_special_tokens=False).ids + [2] for i, text in rows}


def test_token_files_round_trip(spark, docs, rows, scratch):
    spec = tokenizer_json("word_bpe_49k.json")
    token_files.write_token_files(docs, spec, f"{scratch}/ids")
    library, start = Tokenizer.from_str(spec), 0
    for row, (i, text) in zip(token_files.read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect(), rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (i, start, ids)
        start += len(ids)


def test_rows_without_an_id_come_first(spark, scratch):
    text = "a passage of more than fifty bytes that stands in both documents"
    docs = spark.createDataFrame([(4, f"{text}."), (None, text), (-3, "x")], "doc_id long, text string")
    left = {r.doc_id: bytes(r.kept) for r in repeated_bytes.remove_repeats(docs).collect()}
    assert left == {None: text.encode(), -3: b"x", 4: b"."}
    token_files.write_token_files(docs, tokenizer_json("word_bpe_49k.json"), f"{scratch}/ids")
    assert [r.doc_id for r in token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()] == [None, -3, 4]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_agrees_with_the_library(name):
    spec, r = tokenizer_json(name), random.Random(2)
    library, own = Tokenizer.from_str(spec), Encoder(spec)
    parts = [*"abZé 1٣9.,'&%<=\n\t_#*-ßÉǆﬁİ中文😀", "'s", "'LL", "\u0338", "\u0301", "\u3000", "  ", " The", "<|endoftext|>"]
    for _ in range(20_000):
        text = "".join(r.choices(parts, k=r.randint(1, 12)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_wide_values_are_escaped():
    values, lengths = np.array([1, 2**63, 5, 2**60 - 1, 2**60], np.uint64), np.array([2, 3])
    words, offsets, escapes = token_files.encode_ids(values, lengths)
    assert len(escapes) == 2 and (token_files.decode_ids(words, offsets, lengths, escapes) == values).all()
