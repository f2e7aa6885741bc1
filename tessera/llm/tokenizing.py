"""Encoding whole texts with the ``tokenizers`` library, once per distinct word.

Byte-level and word-end BPE tokenizers never join characters across the places
where ``CHUNK`` cuts: before white space, and between letters, digits and signs.
Each distinct chunk is encoded by the library once per worker and then looked up.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from tokenizers import Tokenizer

END_ID = 2
CACHE_CHUNKS = 500_000  # of each generation of a cache
MAX_CACHED_CHARS = 48

# White space as Unicode defines it, which is what the tokenizers split on.
WHITE = "\t-\r \x85\xa0  -     　"
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
# A combining mark joins the character before it, so a run is cut off only before a plain ASCII character.
CHUNK = re.compile(
    rf"[{WHITE}]*(?:[{LATIN}]++(?=[\x00-@\[-`{{-\x7f{WHITE}]|\Z)"
    rf"|[0-9]++(?=[\x00-/:-\x7f{WHITE}]|\Z)"
    rf"|[!-&(-/:-@\[-`{{-~]++(?=[A-Za-z0-9{WHITE}]|\Z)"
    rf"|[^{WHITE}]+)|[{WHITE}]+"
)
PLAIN_WORD = re.compile(rf" ?[{LATIN}]+")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the ``TOKENIZER_DIR`` variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class RecentWords(dict):
    """Computes a value for each word once and keeps those used lately.

    When the current generation is full it becomes the older one, from which words that
    are still in use come back, and the one before is forgotten.
    """

    def __init__(self):
        super().__init__()
        self.older: dict[str, bytes] = {}

    def compute(self, word: str) -> bytes:
        raise NotImplementedError

    def __missing__(self, word: str) -> bytes:
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= MAX_CACHED_CHARS:
            if len(self) >= CACHE_CHUNKS:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value


class Encoder(RecentWords):
    """Maps chunks to their ids, kept as little-endian unsigned 32-bit integers."""

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = re.compile("|".join(re.escape(t.content) for t in added) or r"(?!)", re.I)
        self.model = self.tokenizer.model
        # What the tokenizer turns each letter into, and a space before a word, for its model.
        letters = {c: self.prepared(c) for c in map(chr, range(256)) if PLAIN_WORD.fullmatch(c)}
        self.letters = str.maketrans(letters | {" ": self.prepared(" a").removesuffix(letters["a"])})

    def prepared(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

    def compute(self, text: str) -> bytes:
        if PLAIN_WORD.fullmatch(text):  # most new words; this skips the library's bookkeeping of offsets
            ids = [token.id for token in self.model.tokenize(text.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``, without added special tokens; none for a null or empty text."""
        if not text:
            return b""
        if "<" in text and self.special.search(text):
            return self.compute(text)
        return b"".join(map(self.__getitem__, CHUNK.findall(text)))


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """One encoder per worker process and tokenizer, so that tasks share its cache."""
    return Encoder(spec)


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes``, or a single longer row."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, max_bytes)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
