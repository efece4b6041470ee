"""Finding texts with similar sets of word shingles, exactly, by a size-aware join.

Small ("light") sets meet by subsets: each lists all its subsets of the sizes
that two similar sets must share. Larger ("heavy") sets meet in inverted lists
of their shingles. Only the first fifth of a heavy set is listed, in an order
that puts the shingles of widespread passages last: similar sets always share
one of these. The size that divides light from heavy is the one with the lowest
cost over the sizes in the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm import text as tx
from ordersight.llm.components import connected
from ordersight.llm.storage import stored

WIDTH = 5
#: Documents that must hold a shingle to make it widespread, at any size of the corpus. So the
#: lists of other shingles stay short, and pairs grow with the number of documents.
WIDESPREAD = 30
#: Widespread shingles are marked in a map of this many bits. Where another one shares its
#: place, it counts as widespread too, which only changes the order in which sets are listed.
MARKS = 1 << 26
LIGHT_MOST = 12
#: Shingle codes are counted in parts of so many neighbouring codes; part -1 counts texts by their number of shingles.
PART = 1 << 22
PACKED = "part int, codes binary, n binary"
COUNTS = "part int, code long, n long"
SETS = "doc long, n int, sum1 long, sum2 long, bits binary, rare int, keys array<long>"


def shingles(column: pa.Array, roll: tx.RollingHash) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of texts: first row, row after the last, and each text's distinct shingles as (row, code), in order.

    ASCII letters count as lower case. A text of fewer than five words has all of them as its one shingle.
    """
    for first, stop, data, bounds in tx.slices(column):
        data = tx.LOWER[data]
        starts, ends, rows = tx.words(data, bounds)
        codes = roll.words(data, starts, ends)
        whole = roll.windows(codes, WIDTH)
        own = np.flatnonzero(rows[: len(whole)] == rows[WIDTH - 1 : WIDTH - 1 + len(whole)])
        count = np.bincount(rows, minlength=stop - first)
        short = np.flatnonzero((count > 0) & (count < WIDTH))
        begin = np.searchsorted(rows, short)
        brief = roll.of(roll.sums(codes), begin, begin + count[short])
        row, code = np.r_[rows[own], short], np.r_[whole[own], brief]
        order = np.lexsort((code, row))
        row, code = row[order], code[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
        yield first, stop, row[new], code[new]


def shared_sizes(n: int) -> list[int]:
    """How many shingles a set of ``n`` must share with a similar one, for every size that this may have."""
    return sorted({-(-4 * (n + m) // 9) for m in range(-(-4 * n // 5), 5 * n // 4 + 1)})


def light_bound(sizes: dict[int, int], scan: int = 4) -> int:
    """The largest light size: keys made, with each heavy key costing a scan of its list."""

    def cost(most: int) -> int:
        light = sum(k * sum(comb(n, c) for c in shared_sizes(n)) for n, k in sizes.items() if 0 < n <= 5 * most // 4)
        return light + scan * sum(k * (n // 5 + 1) for n, k in sizes.items() if n > most)

    return min(range(LIGHT_MOST + 1), key=cost)


def sketch(row: np.ndarray, code: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """A parity bit for every residue of a set's codes: sets differ in at least as many codes as bits."""
    width = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64))
    begin = np.r_[0, np.cumsum(width)]
    place = begin[row] + (code & (width[row] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits(np.bincount(place, minlength=begin[-1]) & 1, bitorder="little")
    return [packed[a // 8 : b // 8].tobytes() for a, b in zip(begin, begin[1:])]


def may_link(n: int, bits: bytes, other_n: int, other: bytes) -> bool:
    """False only for sets that cannot be similar."""
    x, y = int.from_bytes(bits, "little"), int.from_bytes(other, "little")
    wide, narrow = max(len(bits), len(other)) * 8, min(len(bits), len(other)) * 8
    if len(bits) < len(other):
        x, y = y, x
    while wide > narrow:
        wide //= 2
        x = (x >> wide) ^ (x & ((1 << wide) - 1))
    return 9 * (x ^ y).bit_count() <= n + other_n


def similar_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of 0.8 or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest id that a chain of similar documents reaches. Texts that are
    null or have no words link with nothing. A row without an id belongs to no
    component and links nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll = tx.RollingHash()
        for b in batches:
            found, sizes = [], []
            for first, stop, row, code in shingles(b.column("text"), roll):
                found.append(code.astype(np.uint32))
                sizes.append(np.minimum(np.bincount(row, minlength=stop - first), PART - 1))
            if not found:
                continue
            codes, n = np.unique(np.concatenate(found), return_counts=True)
            part, starts = np.unique(codes // np.uint32(PART), return_index=True)
            ends = np.r_[starts[1:], len(codes)].astype(np.int64)
            codes, n = (codes % np.uint32(PART)).astype(np.uint32), n.astype(np.uint32)
            pack = lambda x: [x[i:j].tobytes() for i, j in zip(starts, ends)]
            size, texts = np.unique(np.concatenate(sizes), return_counts=True)
            yield tx.batch(
                PACKED,
                np.r_[-1, part.astype(np.int64)].astype(np.int32),
                pa.array([size.astype(np.uint32).tobytes(), *pack(codes)], pa.binary()),
                pa.array([texts.astype(np.uint32).tobytes(), *pack(n)], pa.binary()),
            )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up one part after the other; rows come in the order of their parts."""
        own, total = None, np.zeros(PART, dtype=np.int64)

        def result() -> pa.RecordBatch:
            code = np.flatnonzero(total >= (1 if own == -1 else WIDESPREAD))
            return tx.batch(COUNTS, np.full(len(code), own, np.int32), code + max(own, 0) * PART, total[code])

        for b in batches:
            for part, codes, n in zip(*(b.column(c).to_pylist() for c in ("part", "codes", "n"))):
                if part != own:
                    if own is not None:
                        yield result()
                    own = part
                    total[:] = 0
                total[np.frombuffer(codes, np.uint32)] += np.frombuffer(n, np.uint32)
        if own is not None:
            yield result()

    # Shingles are counted by half of their code, which takes less room in the shuffle. Those that share it count as one.
    packed = docs.mapInArrow(count, PACKED).repartition("part").sortWithinPartitions("part")
    counts = stored(packed.mapInArrow(add_up, COUNTS), "shingle-counts")
    sizes = {r["code"]: r["n"] for r in counts.where("part < 0").toLocalIterator()}
    places = counts.where("part >= 0").select(F.expr(f"pmod(code, {MARKS})").alias("place"))
    marks = places.groupBy(F.expr("cast(place div 64 as int)").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toArrow()
    marked = np.zeros(MARKS // 64, dtype=np.uint64)
    marked[marks.column(0).to_numpy()] = marks.column(1).to_numpy().view(np.uint64)
    widespread = docs.sparkSession.sparkContext.broadcast(marked)
    bound = light_bound(sizes)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll, marked = tx.RollingHash(), widespread.value
        for b in batches:
            for first, stop, row, code in shingles(b.column("text"), roll):
                n = np.bincount(row, minlength=stop - first)
                begin = np.r_[0, np.cumsum(n)]
                total = lambda x: np.diff(np.r_[np.uint64(0), np.cumsum(x)][begin]).view(np.int64)
                place = code % np.uint64(MARKS)
                late = (marked[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                order = np.lexsort((code, late, row))
                listed = (np.arange(len(row)) - begin[row] < n[row] // 5 + 1) & (n[row] > bound)
                keys_row, keys = row[listed], code[order][listed]
                few = np.flatnonzero((n > 0) & (n <= 5 * bound // 4))
                subsets = [
                    (r, (sum(s) * 31 + c) & (2**64 - 1))
                    for r in few.tolist()
                    for c in shared_sizes(int(n[r]))
                    for s in combinations(code[begin[r] : begin[r + 1]].tolist(), c)
                ]
                if subsets:
                    more_row, more = zip(*subsets)
                    keys_row = np.r_[keys_row, np.array(more_row, dtype=np.int64)]
                    keys = np.r_[keys, tx.mix(np.array(more, dtype=np.uint64))]
                    order = np.argsort(keys_row, kind="stable")
                    keys_row, keys = keys_row[order], keys[order]
                yield tx.batch(
                    SETS,
                    b.column("doc").slice(first, stop - first),
                    n.astype(np.int32),
                    total(code),
                    total(tx.mix(code)),
                    pa.array(sketch(row, code, n), pa.binary()),
                    np.bincount(row[~late], minlength=stop - first).astype(np.int32),
                    tx.lists(keys_row, keys.view(np.int64), stop - first),
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll = tx.RollingHash()
        for b in batches:
            sides = []
            for c in ("text_a", "text_b"):
                parts = [(row + first, code) for first, _, row, code in shingles(b.column(c), roll)]
                row, code = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int), np.zeros(0, np.uint64))
                sides.append((np.bincount(row, minlength=b.num_rows), row, code ^ tx.mix(row.astype(np.uint64) + np.uint64(1))))
            (n_a, _, a), (n_b, row, code) = sides
            both = np.bincount(row[np.isin(code, a)], minlength=b.num_rows)
            keep = pa.array(9 * both >= 4 * (n_a + n_b))
            yield pa.RecordBatch.from_arrays([b.column("a").filter(keep), b.column("b").filter(keep)], ["a", "b"])

    sets = stored(docs.mapInArrow(describe, SETS), "sets")
    same = ["n", "sum1", "sum2"]
    one = sets.where("n > 0 and doc is not null").groupBy(*same)
    one = stored(one.agg(F.min("doc").alias("doc"), F.first("bits").alias("bits"), F.first("rare").alias("rare"), F.first("keys").alias("keys")), "distinct-sets")
    lists = one.select(F.posexplode("keys").alias("place", "key"), "doc", "n", "rare")
    heads = lists.groupBy("key").agg(F.min(F.struct("rare", "doc", "n", "place")).alias("top"), F.count("*").alias("size")).where("size > 1")
    heads = heads.select("key", F.col("top.doc").alias("head"), F.col("top.n").alias("head_n"), F.col("top.place").alias("head_place"))
    lists = stored(lists.drop("rare").join(heads, "key"), "inverted-lists")
    texts = stored(docs.join(lists.select("doc").distinct(), "doc").groupBy("doc").agg(F.max("text").alias("text")), "texts")

    def side(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return df.select(F.col("doc").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    @F.pandas_udf("boolean")
    def possible(n: pd.Series, bits: pd.Series, other_n: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([may_link(*pair) for pair in zip(n, bits, other_n, other)], dtype=bool)

    def links(pairs: DataFrame) -> DataFrame:
        """Of pairs of documents ``a`` and ``b``, those that are similar."""
        sketched = pairs.distinct().join(side(one, "a", "n", "bits"), "a").join(side(one, "b", "n", "bits"), "b")
        near = sketched.where("5 * least(n_a, n_b) >= 4 * greatest(n_a, n_b)").where(possible("n_a", "bits_a", "n_b", "bits_b"))
        near = near.select("a", "b").join(side(texts, "a", "text"), "a").join(side(texts, "b", "text"), "b")
        return stored(near.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"), "similar")

    # First the documents of a list meet its head, the one with the fewest rare shingles. In a group
    # of near copies these are its own edits, so what is near any other is near the head,
    # which is the same in most of their lists. Where this leaves a list in several
    # components, the documents of different ones meet; within one, more links change nothing.
    # What stands before the first shingle that two sets share is in one of them only. So two
    # heavy sets need not meet where either has too few shingles left to share with the other.
    def may_meet(n: str, place: str, other_n: str, other_place: str) -> str:
        few = f"least({n}, {other_n})"
        early = f"9 * least({n} - {place}, {other_n} - {other_place}) >= 4 * ({n} + {other_n})"
        return f"5 * {few} >= 4 * greatest({n}, {other_n}) and ({early} or {few} <= {5 * bound // 4})"

    first = links(lists.where("head <> doc").where(may_meet("n", "place", "head_n", "head_place")).select(F.least("head", "doc").alias("a"), F.greatest("head", "doc").alias("b")))
    joined = connected(first)
    reached = lists.join(joined.withColumnRenamed("id", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    split = reached.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_lists = stored(reached.join(split.select("key"), "key"), "open-lists")
    a, b = open_lists.alias("a"), open_lists.alias("b")
    meet = may_meet("a.n", "a.place", "b.n", "b.place")
    across = a.join(b, F.expr(f"a.key = b.key and a.component < b.component and {meet} and a.doc <> a.head and b.doc <> b.head"))
    second = links(across.select(F.expr("least(a.doc, b.doc) as a"), F.expr("greatest(a.doc, b.doc) as b")))
    groups = connected(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(second)).withColumnRenamed("id", "first")
    members = one.select(*same, F.col("doc").alias("first")).join(groups, "first", "left")
    members = members.select(*same, F.coalesce("component", "first").alias("component"))
    return sets.select("doc", *same).join(members, same, "left").select(
        F.col("doc").alias("doc_id"),
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id"),
    )
