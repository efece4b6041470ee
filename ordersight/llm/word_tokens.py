"""Texts as the ids of a vocabulary that drops white space, cut into pieces of a bounded length."""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordersight.llm import text as tx

#: How the vocabulary's texts split into words, after lower-casing.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
PIECES = "doc_id long, piece int, start long, length int, ids binary"
#: Characters outside Latin, Greek, Cyrillic and their marks. Unicode versions differ on which of them
#: are letters, so texts that hold any are left to the vocabulary's own rules as a whole.
OTHER = re.compile(r"[^\x00-\u052F\u1E00-\u206F\u20A0-\u20BF]")
END_OF_TEXT = 0
KNOWN_BYTES = 48 << 20
WORD_BYTES = 160  # what a known word takes besides its letters and ids


class Words:
    """Ids of texts, encoding each different word once in usual scripts.

    The words known are forgotten when they take ``KNOWN_BYTES``, and with this
    object at the end of a task.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.split = regex.compile(PATTERN)
        ids = self.tokenizer.get_vocab()
        self.last = np.zeros(max(ids.values()) + 1, dtype=bool)
        self.last[[i for token, i in ids.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.size = 0

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def learn(self, words: list[str]) -> None:
        for i in range(0, len(words), 4096):
            some = words[i : i + 4096]
            ids = self.ids(" ".join(some))
            flat, ends = ids.tobytes(), ((np.flatnonzero(self.last[ids]) + 1) * 4).tolist()
            each = [flat[a:b] for a, b in zip([0, *ends], ends)]
            self.known.update(zip(some, each, strict=True))
            self.size += sum(WORD_BYTES + len(word) + len(own) for word, own in zip(some, each))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit little-endian integers."""
        # Capital sigma has two small forms; the vocabulary always takes the usual one.
        cut = [
            None if OTHER.search(t) else self.split.findall(unicodedata.normalize("NFC", t).replace("Σ", "σ").lower())
            for t in texts
        ]
        if self.size > KNOWN_BYTES:
            self.known.clear()
            self.size = 0
        self.learn(list({w for words in cut for w in words or () if w not in self.known}))
        return [
            self.ids(t).tobytes() if words is None else b"".join(map(self.known.__getitem__, words))
            for t, words in zip(texts, cut)
        ]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """The tokens of each text and an id 0 after them, in pieces of at most ``capacity``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A text is cut
    only if it is longer than ``capacity``, and then only its last piece is
    shorter. Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (the ids before it), ``length`` and ``ids`` (32-bit little-endian integers).
    Null and empty texts are one piece of one id; repeated rows, and rows without
    an id, are encoded like others. No text stands for a special token.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.uint32(END_OF_TEXT).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(shared.value)
        for b in batches:
            for first, stop, _, _ in tx.slices(b.column("text")):
                rows = b.slice(first, stop - first)
                found = [ids + end for ids in words.encode([t or "" for t in rows.column("text").to_pylist()])]
                pieces = [
                    (doc, at // capacity, at, min(capacity, len(ids) // 4 - at), ids[4 * at : 4 * (at + capacity)])
                    for doc, ids in zip(rows.column("doc_id").to_pylist(), found)
                    for at in range(0, len(ids) // 4, capacity)
                ]
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
                yield tx.batch(PIECES, *map(pa.array, zip(*pieces), types))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
