"""Finding benchmark items in a corpus, also where they are paraphrased.

A stretch of text holds an item if their longest common subsequence of words is
long enough; with the item's answer, its last sentence, nearby, less is enough.
As few of the item's words may then be missing, some of its rarest ones must
stand close together, and only such places are read in full. This leaves out no
place that could count.

How close in meaning the two are is told by short vectors from latent semantic
analysis: words are weighted by how rare they are in the corpus, and a randomised
singular value decomposition of the items, computed over Spark, reduces them to
the directions in which items differ.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm import text as tx

TERMS = 1 << 16  # words share this many hashed terms
RANK = 96
SHORT = 5  # items of fewer words count only word for word
RARE = 3  # rare words of an item that must stand close together
BLOCK = 4000  # items that a task holds at a time
CHUNK = 1 << 12  # words or places looked at together
LEAKS = "doc_id long, item_id long, cosine double, overlap double, answered boolean"


def terms_of(data: np.ndarray, bounds: np.ndarray, roll: tx.RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit code of every word; ASCII letters count as lower case, other ASCII marks as blanks.

    Characters of Chinese, Japanese, Thai, Lao, Khmer and Burmese, which write no blanks
    between words, are words of their own.
    """
    data = WORDS[data]
    starts, ends, rows = tx.words(data, bounds)
    cuts = unspaced(data)
    if len(cuts):
        cuts = np.union1d(cuts, cuts + 3)
        starts = np.union1d(starts, cuts[(cuts < len(data)) & (data[np.minimum(cuts, len(data) - 1)] != 32)])
        ends = np.union1d(ends, cuts[(cuts > 0) & (data[cuts - 1] != 32)])
        rows = np.searchsorted(bounds, starts, "right") - 1
    return rows, roll.words(data, starts, ends)


def unspaced(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without blanks begin in UTF-8; they have three bytes each."""
    at = np.flatnonzero(LEADS[data])
    at = at[at + 2 < len(data)]
    lead, second = data[at], data[at + 1]
    thai_lao = (lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    burmese_khmer = (lead == 0xE1) & np.isin(second, [0x80, 0x81, 0x82, 0x9E, 0x9F])
    return at[(lead >= 0xE3) | thai_lao | burmese_khmer]


WORDS = tx.LOWER.copy()
WORDS[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 32
LEADS = np.isin(np.arange(256), [0xE0, 0xE1, *range(0xE3, 0xEA)])


def term(codes: np.ndarray) -> np.ndarray:
    return (codes & np.uint64(TERMS - 1)).astype(np.int64)


def term_weights(docs: DataFrame) -> np.ndarray:
    """How much each term tells: the logarithm of all documents over those that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll, n, total = tx.RollingHash(), np.zeros(TERMS, dtype=np.int64), 0
        for b in batches:
            for first, stop, data, bounds in tx.slices(b.column("text")):
                rows, codes = terms_of(data, bounds, roll)
                held = np.sort(rows * TERMS + term(codes))
                n += np.bincount(held[np.diff(held, prepend=-1) > 0] % TERMS, minlength=TERMS)
                total += stop - first
        at = np.flatnonzero(n)
        yield tx.batch("term int, n long", np.r_[at, -1].astype(np.int32), np.r_[n[at], total])

    rows = docs.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    at, n = rows.column(0).to_numpy(), rows.column(1).to_numpy()
    held = np.zeros(TERMS)
    held[at[at >= 0]] = n[at >= 0]
    return np.log((1 + n[at < 0].sum()) / (1 + held)).astype(np.float32)


def latent_space(items: DataFrame, weights: np.ndarray, rounds: int = 3) -> np.ndarray:
    """A vector for every term, from a randomised singular value decomposition of the items' TF-IDF rows.

    Every round multiplies a thin matrix with the items and their transpose: tasks
    return sums for the terms that they meet, never rows for items.
    """
    size = "term int, sums array<float>"

    def multiply(basis: np.ndarray) -> np.ndarray:
        shared = items.sparkSession.sparkContext.broadcast(basis)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            roll, total = tx.RollingHash(), np.zeros((TERMS, RANK), dtype=np.float32)
            for b in batches:
                for _, stop, data, bounds in tx.slices(b.column("text"), 1 << 18):
                    rows, codes = terms_of(data, bounds, roll)
                    at = term(codes)
                    length = np.sqrt(np.bincount(rows, weights[at] ** 2, len(bounds) - 1)) + 1e-9
                    value = (weights[at] / length[rows])[:, None].astype(np.float32)
                    seen = np.zeros((len(bounds) - 1, RANK), dtype=np.float32)
                    np.add.at(seen, rows, shared.value[at] * value)
                    np.add.at(total, at, seen[rows] * value)
            at = np.flatnonzero(total.any(axis=1))
            yield tx.batch(size, at.astype(np.int32), tx.lists(np.repeat(np.arange(len(at)), RANK), total[at].ravel(), len(at)))

        parts = items.select("text").mapInArrow(run, size)
        parts = parts.groupBy("term").agg(*(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(RANK))).toArrow()
        out = np.zeros((TERMS, RANK))
        if parts.num_rows:
            out[parts.column(0).to_numpy()] = np.stack([parts.column(i + 1).to_numpy() for i in range(RANK)], axis=1)
        return out

    basis = np.random.default_rng(0).standard_normal((TERMS, RANK)).astype(np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(multiply(basis))[0].astype(np.float32)
    return basis


class Item:
    """An item's words as bit masks, for subsequences, and the words of its answer.

    ``span`` is the length of a stretch that can hold it, ``least`` how many of
    its words a stretch must hold in order. Items of fewer than ``SHORT`` words
    must stand there as they are.
    """

    def __init__(self, codes: np.ndarray, answer: int, overlap: float, answered: float) -> None:
        self.size, self.answer = len(codes), codes[len(codes) - answer :].tobytes() if answer else b""
        self.span = self.size + self.size // 4 + 1
        self.least = max(1, math.ceil((min(overlap, answered) if answer else overlap) * self.size - 1e-9))
        if self.size < SHORT:
            self.span = self.least = self.size
        self.masks: dict[int, int] = {}
        for i, c in enumerate(codes.tolist()):
            self.masks[c] = self.masks.get(c, 0) | (1 << i)

    def common(self, codes: np.ndarray) -> int:
        """The length of the longest common subsequence, a bit for each of the item's words."""
        full = (1 << self.size) - 1
        row = full
        for c in codes.tolist():
            match = row & self.masks.get(c, 0)
            if match:
                row = ((row + match) | (row - match)) & full
        return self.size - row.bit_count()

    def best(self, codes: np.ndarray, low: int, high: int, begin: int, end: int, overlap: float, answered: float) -> tuple[float, bool, int] | None:
        """Share, answer and start of the best stretch from ``low`` to ``high`` that counts, in a text from ``begin`` to ``end``."""
        if self.common(codes[low:high]) < self.least:
            return None
        found, near = None, 2 * self.size + 24  # words from a stretch to the answer
        for j in range(low, high):
            if int(codes[j]) not in self.masks:
                continue
            common = self.common(codes[j : min(j + self.span, end)])
            if common < self.least or (found and common / self.size < found[0]):
                continue
            told = bool(self.answer) and self.answer in codes[max(begin, j - near) : min(end, j + self.span + near)].tobytes()
            if common / self.size >= (min(overlap, answered) if told else overlap):
                found = max(found or (0.0, False, 0), (common / self.size, told, j))
                if common == self.size and (told or not self.answer):
                    break
        return found


class Places:
    """Finds where texts can hold items: places with enough of an item's rarest words, and of all its words."""

    def __init__(self, wanted: list[Item], rows: np.ndarray, codes: np.ndarray, weights: np.ndarray) -> None:
        self.span, self.least = (np.array([getattr(i, k) for i in wanted], dtype=np.int64) for k in ("span", "least"))
        size = np.array([i.size for i in wanted], dtype=np.int64)
        self.rare = np.minimum(RARE, self.least)
        self.vocabulary, word = np.unique(codes, return_inverse=True)
        self.known = np.zeros(TERMS, dtype=bool)
        self.known[term(codes)] = True
        self.held = np.zeros((len(wanted), len(self.vocabulary) // 8 + 1), dtype=np.uint8)
        np.bitwise_or.at(self.held, (rows, word >> 3), (1 << (word & 7)).astype(np.uint8))
        order = np.lexsort((word, -weights[term(codes)], rows))
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        first = order[rank < (size - self.least + self.rare)[rows]]
        pairs = np.unique(word[first] * len(wanted) + rows[first])
        self.items = pairs % max(1, len(wanted))
        self.bounds = np.searchsorted(pairs // max(1, len(wanted)), np.arange(len(self.vocabulary) + 1))

    def find(self, rows: np.ndarray, codes: np.ndarray, begin: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Item, row, start and end of each place."""
        at = np.flatnonzero(self.known[term(codes)])
        word = np.searchsorted(self.vocabulary, codes[at])
        same = self.vocabulary[np.minimum(word, len(self.vocabulary) - 1)] == codes[at]
        at, word = at[same], word[same]
        for a in range(0, len(at), CHUNK):  # neighbouring parts share the words of the longest stretch
            stop = np.searchsorted(at, at[min(a + CHUNK, len(at)) - 1] + self.span.max(), "right")
            yield from self.among(at[a:stop], word[a:stop], rows, begin, at, word)

    def among(
        self, at: np.ndarray, word: np.ndarray, rows: np.ndarray, begin: np.ndarray, all_at: np.ndarray, all_word: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """The places that begin at some of the known words; ``all_at`` and ``all_word`` are those of all texts."""
        times = self.bounds[word + 1] - self.bounds[word]
        item = self.items[ragged(self.bounds[word], times)]
        order = np.argsort(item, kind="stable")
        item, place = item[order], np.repeat(at, times)[order]
        last = np.arange(len(item)) + self.rare[item] - 1
        k = np.flatnonzero(last < len(item))
        k = k[(item[last[k]] == item[k]) & (place[last[k]] - place[k] < self.span[item[k]]) & (rows[place[last[k]]] == rows[place[k]])]
        item, place = item[k], place[k]
        low = np.maximum(begin[rows[place]], place - self.span[item] + 1)
        high = np.minimum(begin[rows[place] + 1], place + self.span[item])
        keep = np.zeros(len(item), dtype=bool)
        for a in range(0, len(item), CHUNK):
            part = slice(a, a + CHUNK)
            first, stop = np.searchsorted(all_at, low[part]), np.searchsorted(all_at, high[part])
            near = all_word[ragged(first, stop - first)]
            mine = np.repeat(np.arange(len(first)), stop - first)
            held = self.held[item[part][mine], near >> 3] >> (near & 7).astype(np.uint8) & 1
            keep[part] = np.bincount(mine, held, len(first)) >= self.least[item[part]]
        item, place, low, high = item[keep], place[keep], low[keep], high[keep]
        if len(item):
            head = np.flatnonzero(np.r_[True, (item[1:] != item[:-1]) | (low[1:] > high[:-1]) | (rows[place[1:]] != rows[place[:-1]])])
            yield from zip(item[head].tolist(), rows[place[head]].tolist(), low[head].tolist(), high[np.r_[head[1:], len(item)] - 1].tolist())


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def answer_of(text: str) -> str:
    """The last sentence of an item, if more than it stands before it."""
    parts = [p for p in re.split(r"(?<=[.!?])\s+", text.strip()) if p.strip(" .!?")]
    return parts[-1] if len(parts) > 1 else ""


def find_leaks(docs: DataFrame, items: DataFrame, overlap: float = 0.8, answered: float = 0.6) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Returns ``doc_id``, ``item_id``,
    ``overlap`` (the share of the item's words that a stretch of about its
    length holds in order), ``answered`` (the item's last sentence stands in or
    near it) and the ``cosine`` of the two. A pair counts from an overlap of
    ``overlap`` on, with the answer from ``answered`` on; all such pairs are
    found. Items of two to four words count only where they stand word for word.
    Null and empty texts match nothing, nor do items of a single word. Repeated
    rows give a pair once. Rows without an id are left out.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    weights = term_weights(docs)
    basis = latent_space(items, weights)
    space = docs.sparkSession.sparkContext.broadcast((basis * weights[:, None], weights))
    blocks = -(-items.count() // BLOCK)

    def search(given: list[tuple[int, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            roll, (vectors, weights) = tx.RollingHash(), space.value
            words = lambda texts: terms_of(*tx.buffers(pa.array(texts, pa.string())), roll)
            rows, codes = words([t for _, t in given])
            long = np.flatnonzero(np.bincount(rows, minlength=len(given)) >= 2)
            if not len(long):
                return
            texts = [given[i] for i in long]
            rows, codes = words([t for _, t in texts])
            ends = np.searchsorted(rows, np.arange(len(texts) + 1))
            tail = np.bincount(words([answer_of(t) for _, t in texts])[0], minlength=len(texts))
            wanted = [Item(codes[a:b], int(n), overlap, answered) for a, b, n in zip(ends, ends[1:], tail)]
            targets = np.add.reduceat(vectors[term(codes)], ends[:-1], axis=0)
            places = Places(wanted, rows, codes, weights)
            for b in batches:
                ids, best = b.column("doc_id").to_pylist(), {}
                for first, _, data, bounds in tx.slices(b.column("text"), 1 << 19):
                    rows, codes = terms_of(data, bounds, roll)
                    begin = np.searchsorted(rows, np.arange(len(bounds)))
                    for i, row, low, high in places.find(rows, codes, begin):
                        found = wanted[i].best(codes, low, high, begin[row], begin[row + 1], overlap, answered)
                        if found:
                            share, answer, j = found
                            own = vectors[term(codes[j : min(j + wanted[i].span, begin[row + 1])])].sum(axis=0)
                            near = float(own @ targets[i] / (np.linalg.norm(own) * np.linalg.norm(targets[i]) + 1e-9))
                            key = ids[first + row], texts[i][0]
                            best[key] = max(best.get(key, (0.0, 0.0, False)), (share, near, answer))
                if best:
                    yield tx.batch(LEAKS, *map(list, zip(*((d, i, c, s, t) for (d, i), (s, c, t) in best.items()))))

        return run

    found = []
    for k in range(max(1, blocks)):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(max(1, blocks))) == k).orderBy("item_id", "text")
        found.append(docs.mapInArrow(search([tuple(r) for r in some.collect()]), LEAKS))
    pairs = reduce(DataFrame.union, found)
    return pairs.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("overlap").alias("overlap"), F.max("answered").alias("answered"))
