"""Token counts at every prefix of a text, by dynamic programming.

In byte-pair encoding, the tokens of a word's prefix are the tokens of a shorter
prefix plus one last token, and exactly one last token is compatible with the one
before it.  Going through a word once therefore gives the exact count at each of
its prefixes.  Distinct words are solved once per worker.  A text keeps the change
of the count at each character, so truncation and budget questions are answered by
sums, without encoding anything again.
"""

from __future__ import annotations

import functools
import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.tokenizing import WHITE, RecentWords, slices, tokenizer_json
from tessera.sources.tables import read_table

STEP = np.dtype(np.int16)  # change of the count at one character
CACHED_PAIRS = 2_000_000
LIMIT = 1024

# Numbers that Python's \d leaves out but the tokenizer's split counts as numbers.
OTHER_NUMBERS = "".join(
    re.escape(c) for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("Nl", "No")
)
# Latin letters first and numbers last: the long class is then seldom searched.
LETTERS = rf"(?:[A-Za-zÀ-ÖØ-öø-ÿ]++|[^\W\d_{OTHER_NUMBERS}])++"
OTHERS = rf"(?:[^\w{WHITE}]|_)++"
NUMBERS = rf"[\d{OTHER_NUMBERS}]++"
CONTRACTION = r"(?<! )'(?:[stmd]|re|ve|ll)"
# White space together with the word, number or punctuation after it.
UNIT = re.compile(rf"[{WHITE}]*(?:{CONTRACTION}|{LETTERS}|{OTHERS}|{NUMBERS})|[{WHITE}]+")
LEADING_WHITE = re.compile(rf"[{WHITE}]*")


def byte_letters() -> dict[int, str]:
    """What byte-level vocabularies write for the bytes that aren't printable characters."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class PrefixCounts(RecentWords):
    """Maps units of text to the change of the token count at each of their characters."""

    def __init__(self, spec: str):
        super().__init__()
        plain = json.loads(spec) | {"pre_tokenizer": None, "normalizer": None, "added_tokens": [], "post_processor": None}
        self.bpe = Tokenizer.from_str(json.dumps(plain))
        self.words = {i: t for t, i in self.bpe.get_vocab().items()}
        self.tokens = ahocorasick.Automaton()  # finds all tokens that end at a place, the longest first
        for i, t in self.words.items():
            self.tokens.add_word(t, (i, len(t)))
        self.tokens.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.letters = byte_letters()
        added = [t.content for t in Tokenizer.from_str(spec).get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None

    def follows(self, before: int, token: int) -> bool:
        """Whether encoding gives ``before`` and ``token`` side by side; -1 stands for the start."""
        ids = [token] if before < 0 else [before, token]
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        fits = self.pairs[before, token] = self.bpe.encode("".join(self.words[i] for i in ids)).ids == ids
        return fits

    def word(self, text: str) -> list[int]:
        """Tokens of each prefix of one pre-token, by characters; starts with 0 for no character."""
        if text == " ":
            return [0, 1]
        data = text.encode()
        shown = data.decode("latin-1").translate(self.letters)
        pairs, last, count = self.pairs, [-1], [0]
        for end, (token, size) in self.tokens.iter(shown):
            if end + 1 < len(last):
                continue  # the last token of this prefix is known
            before = last[end + 1 - size]
            fits = pairs.get((before, token))
            if fits or fits is None and self.follows(before, token):
                last.append(token)
                count.append(count[end + 1 - size] + 1)
        if len(data) == len(text):
            return count
        return [0] + [count[i + 1] for i in range(len(data)) if i + 1 == len(data) or data[i + 1] & 0xC0 != 0x80]

    def compute(self, unit: str) -> bytes:
        white = LEADING_WHITE.match(unit).end()
        counts = self.word(unit[:white])  # white space at the end of a text is one pre-token
        body = unit[white:]
        if body:
            # Followed by a word, all but the last white-space character stand alone;
            # the last one joins the word if it is a space.
            base = self.word(unit[: white - 1])[-1] if white > 1 else 0
            if unit[white - 1 : white] == " ":
                counts += [base + n for n in self.word(" " + body)[2:]]
            else:
                base += self.word(unit[white - 1 : white])[-1] if white else 0
                steps = self.word(body)[1:]
                if len(body) == 3 and re.fullmatch(CONTRACTION, body):
                    steps[1] = 2  # an apostrophe and one letter are no contraction yet
                counts += [base + n for n in steps]
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def plain_steps(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, UNIT.findall(text)))

    def steps(self, text: str | None) -> np.ndarray:
        """The change of the token count at each character of ``text``."""
        if not text:
            return np.zeros(0, STEP)
        parts = self.special.split(text) if self.special and "<" in text else [text]
        found = []
        for before, special in zip(parts[::2], parts[1::2]):
            # Until its last character, a special string is ordinary text after what precedes it.
            partial = np.frombuffer(self.plain_steps(before + special[:-1]), STEP)
            whole = np.frombuffer(self.plain_steps(before), STEP).sum() + 1
            found += [partial, np.array([whole - partial.sum()], STEP)]
        return np.concatenate([*found, np.frombuffer(self.plain_steps(parts[-1]), STEP)])


@functools.lru_cache(maxsize=2)
def prefix_counts(spec: str) -> PrefixCounts:
    return PrefixCounts(spec)


def tokens_in_prefix(steps: bytes, n_chars: int) -> int:
    """Exact number of tokens of the first ``n_chars`` characters."""
    return int(np.frombuffer(steps, STEP, count=n_chars).sum(dtype=np.int64))


def longest_prefix(steps: np.ndarray, limit: int) -> int:
    """Characters of the longest prefix that has at most ``limit`` tokens."""
    fitting = np.flatnonzero(np.cumsum(steps, dtype=np.int64) <= limit)
    return int(fitting[-1]) + 1 if len(fitting) else 0


def count_tokens(docs: DataFrame, spec: str, limit: int = LIMIT) -> DataFrame:
    """Token counts of every row of (doc_id, text) under a byte-level BPE tokenizer.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, ``fitting_chars`` (the longest prefix
    of at most ``limit`` tokens) and ``steps``, from which ``tokens_in_prefix`` answers
    for any prefix.  A null text counts as empty, with 0 tokens.  Repeated rows stay;
    other columns are ignored.
    """
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, fitting_chars bigint, steps binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = prefix_counts(spec)
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            steps = [table.steps(t) for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"],
                pa.array([len((t or "").encode()) for t in texts], pa.int64()),
                pa.array([int(s.sum(dtype=np.int64)) for s in steps], pa.int64()),
                pa.array([longest_prefix(s, limit) for s in steps], pa.int64()),
                pa.array([s.tobytes() for s in steps], pa.binary()),
            ], names=["doc_id", "n_bytes", "n_tokens", "fitting_chars", "steps"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024 tokens."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    counted = count_tokens(docs, tokenizer_json("byte_bpe_50k.json", tokenizer_dir))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"), "fitting_chars")
