"""Removing passages of words that an earlier document holds too.

Windows are compared level by level. The first level takes half the window's
length, and of these short windows only one in about four: the lowest code
within each full window, which equal windows choose alike. Only where a short
window repeats in another document is it extended to twice its length, and only
those full windows are compared. Longer repeats are unions of repeated full
windows, so no further level can remove more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm import text as tx
from ordersight.llm.storage import stored

SEEN = "key long, doc long, mark int"
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def representatives(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry per key and document, with a mark.

    Of the documents of a batch that share a key, the smallest stands for all:
    its mark is 1, or 0 if it is alone. The others get marks from 2, by which
    Spark deals them out, so that a key in very many documents brings only one
    row per batch to one task.
    """
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
    keys, docs = keys[new], docs[new]
    head = np.ones(len(keys), dtype=bool)
    head[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(head)
    size = np.diff(np.r_[at, len(keys)])
    rank = np.arange(len(keys)) - np.repeat(at, size)
    mark = np.where(rank > 0, rank + 1, np.repeat(size, size) > 1)
    return keys, docs, mark.astype(np.int32)


def windows_of(
    data: np.ndarray, bounds: np.ndarray, size: int, roll: tx.RollingHash
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word, code and code of the chosen half window of each window of ``size`` words."""
    starts, ends, rows = tx.words(data, bounds)
    codes = roll.words(data, starts, ends)
    whole = roll.windows(codes, size)
    half = roll.windows(codes, (size + 1) // 2)
    chosen = tx.lowest(half, size - (size + 1) // 2 + 1)
    own = np.flatnonzero(rows[: len(whole)] == rows[size - 1 : size - 1 + len(whole)])
    return rows[own], own, whole[own], half[chosen[own]]


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """Codes of the windows of each document (``doc``, ``text``) that start in one with a smaller id.

    Returns ``doc`` and ``keys``, for documents that have any.
    """

    def seen(pick: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            roll = tx.RollingHash()
            for b in batches:
                ids = b.column("doc").to_numpy(zero_copy_only=False)
                found = [pick(b, ids, *part, roll) for part in tx.slices(b.column("text"))]
                if found:
                    keys, of, mark = representatives(*(np.concatenate(x) for x in zip(*found)))
                    yield tx.batch(SEEN, keys.view(np.int64), of, mark)

        return run

    def halves(b, ids, first, stop, data, bounds, roll):
        rows, _, _, half = windows_of(data, bounds, size, roll)
        new = np.ones(len(half), dtype=bool)
        new[1:] = (half[1:] != half[:-1]) | (rows[1:] != rows[:-1])
        return half[new], ids[first:stop][rows[new]]

    def wholes(b, ids, first, stop, data, bounds, roll):
        rows, _, whole, half = windows_of(data, bounds, size, roll)
        alive = b.column("keys").slice(first, stop - first)
        owner = np.repeat(np.arange(stop - first), alive.value_lengths().to_numpy(zero_copy_only=False))
        codes = alive.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        tag = lambda code, row: code ^ tx.mix(row.astype(np.uint64) + np.uint64(1))
        keep = np.isin(tag(half, rows), tag(codes, owner))
        return whole[keep], ids[first:stop][rows[keep]]

    docs = docs.where("doc is not null")
    group = Window.partitionBy("key", "part")  # one partitioning serves both bounds
    part = F.greatest("mark", F.lit(1)).alias("part")
    short = (
        docs.mapInArrow(seen(halves), SEEN)
        .select("key", "doc", "mark", part)
        .select("*", F.min("doc").over(group).alias("least"), F.max("doc").over(group).alias("most"))
        .where("mark > 0 or least < most")
    )
    alive = stored(short.groupBy("doc").agg(F.collect_list("key").alias("keys")), "half-windows")
    full = (
        docs.join(alive, "doc")
        .mapInArrow(seen(wholes), SEEN)
        .select("key", "doc", "mark", part)
        .withColumn("least", F.min("doc").over(group))
        .where("mark > 1 or least < doc")
    )
    return stored(full.groupBy("doc").agg(F.collect_list("key").alias("keys")), "repeated-windows")


def remove_repeated_passages(docs: DataFrame, size: int = 13, with_text: bool = True) -> DataFrame:
    """Remove every word covered by ``size`` consecutive words that start in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` (of the words left, joined by one space) and, unless
    ``with_text`` is false, these words as ``kept``. Repeats within a document
    and between rows of the same id stay. Null and empty texts have no words.
    A row without an id stays whole and removes nothing elsewhere.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll = tx.RollingHash()
        for b in batches:
            out = []
            for doc, text, keys in zip(b.column("doc").to_pylist(), b.column("text"), b.column("keys")):
                raw = (text.as_py() or "").encode()
                tokens = raw.split()
                left = tokens
                if keys.is_valid:
                    data = np.frombuffer(raw, dtype=np.uint8)
                    _, at, whole, _ = windows_of(data, np.array([0, len(raw)]), size, roll)
                    edge = np.zeros(len(tokens) + 1, dtype=np.int64)
                    hit = at[np.isin(whole, keys.values.to_numpy(zero_copy_only=False).view(np.uint64))]
                    np.add.at(edge, hit, 1)
                    np.add.at(edge, hit + size, -1)
                    left = list(compress(tokens, (np.cumsum(edge[:-1]) == 0).tolist()))
                kept = b" ".join(left)
                digest = hashlib.sha256(kept).hexdigest()
                out.append((doc, len(tokens), len(tokens) - len(left), digest, kept.decode() if with_text else None))
            if out:
                yield tx.batch(RESULT, *(pa.array(x, t) for x, t in zip(zip(*out), KINDS)))

    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    found = docs.join(repeated_windows(docs, size), "doc", "left").mapInArrow(cut, RESULT)
    return found if with_text else found.drop("kept")


KINDS = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
