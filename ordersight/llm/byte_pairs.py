"""Byte-pair encoding of texts and back, by recursive queries over token rows in each task.

A task loads the merge table into a DuckDB database in its own memory. Each new
word becomes rows of tokens, one per byte; a recursive query joins neighbours
with the merge table and contracts each word's leftmost pair of the lowest rank
until no word has a pair left. Decoding joins the ids of a text with the
vocabulary and aggregates the bytes in order.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm import text as tx

#: How texts split into words before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RESULT = "doc_id long, ids array<int>, decoded binary"
KEPT_WORDS = 300_000  # about 200 bytes each

MERGE = """
WITH RECURSIVE state(step, word, place, id, after, next_id) AS (
    SELECT 0, word, place, id, after, next_id FROM letters
  UNION ALL
    SELECT s.step + 1, s.word, s.place,
           if(s.place = b.place, b.rank, s.id),
           if(s.place = b.place, b.after, s.after),
           if(s.place = b.place, b.next_id, if(s.after = b.place, b.rank, s.next_id))
    FROM (
        SELECT f.word, (f.best >> 46)::INT AS rank, ((f.best >> 23) & 8388607)::INT AS place, t.place AS gone, t.after, t.next_id
        FROM (
            SELECT word, min((rank::BIGINT << 46) | (place::BIGINT << 23) | after) AS best
            FROM state JOIN merges ON id = first AND next_id = second GROUP BY word
        ) f JOIN state t ON t.word = f.word AND t.place = (f.best & 8388607)
    ) b JOIN state s ON s.word = b.word AND s.place <> b.gone
)
SELECT s.word, list(s.id ORDER BY s.place) AS ids
FROM state s JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY s.word ORDER BY s.word
"""
#: One step for very long words, which would take a step for each of their pairs: all pairs of the
#: lowest rank at once, every second one where they overlap. No lower pair can come up in between.
CONTRACT = """
CREATE OR REPLACE TABLE letters AS
WITH pairs AS (
    SELECT *, row_number() OVER w AS n, lead(id) OVER w AS beside FROM letters WINDOW w AS (PARTITION BY word ORDER BY place)
), hits AS (
    SELECT p.*, rank, coalesce(rank = min(rank) OVER (PARTITION BY word), false) AS hit
    FROM pairs p LEFT JOIN merges ON id = first AND beside = second
), runs AS (
    SELECT *, n - sum(hit::INT) OVER (PARTITION BY word ORDER BY n) AS run FROM hits
), taken AS (
    SELECT *, hit AND row_number() OVER (PARTITION BY word, hit, run ORDER BY n) % 2 = 1 AS take FROM runs
)
SELECT word, place, if(take, rank, id) AS id
FROM (SELECT *, lag(take, 1, false) OVER (PARTITION BY word ORDER BY n) AS gone FROM taken) WHERE NOT gone
"""
LONG_WORD = 300
DECODE = """
SELECT doc, string_agg(letters, '' ORDER BY place) AS letters
FROM ids JOIN vocabulary USING (id) GROUP BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of lines "base64 rank"."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Coder:
    """Encodes and decodes with a database of one thread in this process."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.split = regex.compile(PATTERN)
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        parts = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.load("merges", **dict(zip(("first", "second", "rank"), np.array(parts, dtype=np.int32).T)))
        self.load("vocabulary", id=np.array(list(ranks.values()), dtype=np.int32), letters=[t.decode("latin-1") for t in ranks])
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def load(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as 32-bit integers."""
        size = np.array([len(w) for w in words])
        ids = self.bytes[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words), dtype=np.int32), size)
        place = (np.arange(len(ids)) - np.repeat(np.cumsum(size) - size, size)).astype(np.int32)
        if size.max() > LONG_WORD:
            self.load("letters", word=word, place=place, id=ids)
            before, left = -1, len(ids)
            while before != left:
                before, left = left, self.db.execute(CONTRACT).fetchone()[0]
            query = "SELECT list(id ORDER BY place) AS ids FROM letters GROUP BY word ORDER BY word"
        else:
            next_id = np.where(np.r_[word[1:] == word[:-1], False], np.r_[ids[1:], 0], -1).astype(np.int32)
            self.load("letters", word=word, place=place, id=ids, after=place + 1, next_id=next_id)
            query = MERGE
        found = self.db.sql(query).to_arrow_table().column("ids").combine_chunks()
        flat, ends = found.flatten().to_numpy().tobytes(), np.cumsum(np.r_[0, found.value_lengths().to_numpy()]) * 4
        return [flat[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def learn(self, pieces: set[str]) -> None:
        """Add pieces of texts, which split into words on their own, to those known."""
        if len(self.words) + len(self.pieces) > KEPT_WORDS:
            for known in (self.words, self.pieces):
                for oldest in list(islice(known, len(known) // 2)):
                    del known[oldest]
        split = {p: self.split.findall(p) for p in pieces if p not in self.pieces}
        new = {w for words in split.values() for w in words if w not in self.words}
        raw = {w: w.encode() for w in new}
        self.words.update((w, np.int32(self.ranks[b]).tobytes()) for w, b in raw.items() if b in self.ranks)
        rest = [w for w in new if w not in self.words]
        for some in ([w for w in rest if len(raw[w]) <= LONG_WORD], [w for w in rest if len(raw[w]) > LONG_WORD]):
            if some:
                self.words.update(zip(some, self.merge([raw[w] for w in some])))
        self.pieces.update((p, b"".join([self.words[w] for w in words])) for p, words in split.items())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        cut = [pieces_of(t) for t in texts]
        distinct = {p for pieces in cut for p in pieces}
        if not distinct <= self.pieces.keys():
            self.learn(distinct)
        return [np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), dtype=np.int32) for pieces in cut]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes that the ids of each text stand for."""
        size = [len(x) for x in ids]
        flat = np.concatenate([*ids, np.zeros(0, dtype=np.int32)]).astype(np.int32)
        self.load("ids", doc=np.repeat(np.arange(len(ids), dtype=np.int32), size), place=np.arange(len(flat), dtype=np.int32), id=flat)
        out = [b""] * len(ids)
        for doc, letters in self.db.execute(DECODE).fetchall():
            out[doc] = letters.encode("latin-1")
        return out


#: A blank before a character that is not white space always begins a word.
APART = re.compile(r"(?= \S)")
#: So does a blank after such a character: only these blanks may stand within a word.
INSIDE = re.compile(r"\s (?!\S)")


def pieces_of(text: str) -> list[str]:
    """Cut a text before blanks where a word always begins."""
    if "\0" in text or INSIDE.search(text):
        return APART.split(text)
    return text.replace(" ", "\0 ").split("\0")


def coder_of(kept: dict) -> Coder:
    """The coder of this process, kept beside the ranks that tasks share.

    So it lasts, with the words it knows, from one task to the next. Spark drops
    both from a worker when another stage needs it.
    """
    if "coder" not in kept:
        kept["coder"] = Coder(kept["ranks"])
    return kept["coder"]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode each text with a byte-pair vocabulary and decode the ids again.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per row of ``docs``: ``doc_id``, ``ids`` and ``decoded``, the bytes that
    the ids stand for. No text stands for a special token. Null and empty texts
    have no ids. ``ranks`` must hold every single byte; see ``read_ranks``.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(shared.value)
        for b in batches:
            for first, stop, _, _ in tx.slices(b.column("text")):
                ids = coder.encode([t or "" for t in b.column("text").slice(first, stop - first).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield tx.batch(RESULT, b.column("doc_id").slice(first, stop - first), lists, pa.array(coder.decode(ids), pa.binary()))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, RESULT)


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
