"""Compressing vectors to short codes: each part of a vector becomes the number of its nearest entry.

Entries are learnt by Lloyd's rounds in whole numbers, so the result does not
depend on how the vectors are spread. A part remembers its entry and the exact
distance to it. As long as that entry stays where it is, only entries that moved
can have come nearer, so only those are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from ordersight.llm import text as tx
from ordersight.sources.tables import new_output_dir

SUMS = "part long, entry long, place long, total long, n long"
SCALE = 4096
LARGEST = 1 << 26


@dataclass(frozen=True)
class Books:
    """One codebook per part: ``entries[part, entry]`` is a vector of whole numbers."""

    entries: np.ndarray
    moved: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all numbers in decimals, by part, entry and place, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def assign(cells: np.ndarray, entries: np.ndarray, distances: np.ndarray, books: Books) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part and the squared distance to it, the lowest entry among equals.

    ``cells`` has a row per vector with its parts; ``entries`` and ``distances``
    are those of the round before, with entry -1 where there was none.
    """
    entries, distances = entries.copy(), distances.copy()
    for part, book in enumerate(books.entries):
        entry, distance = entries[:, part], distances[:, part]
        lost = (entry < 0) | books.moved[part][entry]
        distance[lost] = np.iinfo(np.int64).max
        entry[lost] = len(book)
        for number, center in enumerate(book):
            rows = np.arange(len(cells)) if books.moved[part][number] else np.flatnonzero(lost)
            gap = cells[rows, part] - center
            found = np.einsum("ij,ij->i", gap, gap)
            nearer = (found < distance[rows]) | ((found == distance[rows]) & (number < entry[rows]))
            distance[rows[nearer]] = found[nearer]
            entry[rows[nearer]] = number
    return entries, distances


def matrix(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    """The rows of a binary column as an array of numbers."""
    data, bounds = tx.buffers(column)
    return np.frombuffer(data[bounds[0] : bounds[-1]].tobytes(), dtype=kind).reshape(len(column), *shape)


def binary(values: np.ndarray) -> pa.Array:
    size = values[0].nbytes if len(values) else 0
    ends = np.arange(len(values) + 1, dtype=np.int32) * size
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())])


def sums(cells: np.ndarray, entries: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """For each part, entry and place, the sum over the vectors that chose it, and their number."""
    for part in range(cells.shape[1]):
        n = np.bincount(entries[:, part], minlength=size)
        total = np.zeros((size, cells.shape[2]), dtype=np.int64)
        np.add.at(total, entries[:, part], cells[:, part])
        for entry in np.flatnonzero(n).tolist():
            yield from ((part, entry, place, x, int(n[entry])) for place, x in enumerate(total[entry].tolist()))


def code_vectors(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6) -> tuple[DataFrame, Books]:
    """Code every vector by the nearest codebook entry of each of its parts.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are kept, but for
    ``code`` and ``error``, which are replaced. Components count in steps of
    1/4096, rounded down, and beyond 16,384 as that. The vectors of the ``size``
    smallest ids are the first entries; each round moves every entry to the mean
    of its parts, rounded down. Entries that no part chooses stay.

    Returns the coded vectors and the codebooks. ``code`` has two hex digits per
    part, ``error`` is the squared distance between vector and entries. Vectors
    that are null or hold a null or non-finite component are left out, as are
    those of another length than the first; repeated rows count each. No vectors
    give no rows and empty codebooks. The length must be a multiple of ``parts``.

    Each round reads and writes all vectors once; only sums per entry reach the
    Spark driver. Two folders take turns, so the rounds never fill the storage.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.drop("code", "error").where(F.col("embedding").isNotNull() & finite)
    first = usable.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(size).collect()
    length = len(first[0]["embedding"]) if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components do not divide into {parts} equal parts")
    others = StructType([f for f in usable.schema.fields if f.name != "embedding"])
    state = StructType([*others, *(StructField(f"__{n}", BinaryType()) for n in ("cells", "entries", "distances"))])
    coded = StructType([*others, StructField("code", StringType()), StructField("error", LongType())])

    def whole(values: np.ndarray) -> np.ndarray:
        cells = np.clip(np.floor(values.astype(np.float64) * SCALE), -LARGEST, LARGEST)
        return cells.astype(np.int32).reshape(-1, parts, length // parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cells = whole(b.column("embedding").flatten().to_numpy(zero_copy_only=False))
            entries = np.full((len(b), parts), -1, dtype=np.int64)
            yield add(b, state, binary(cells), binary(entries.astype(np.int8)), binary(entries))

    def add(b: pa.RecordBatch, schema: StructType, *columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(b.column(n) for n in others.names), *columns], schema.names)

    def nearest(b: pa.RecordBatch, books: Books) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cells = matrix(b.column("__cells"), np.int32, parts, -1).astype(np.int64)
        entries = matrix(b.column("__entries"), np.int8, parts).astype(np.int64)
        return cells, *assign(cells, entries, matrix(b.column("__distances"), np.int64, parts), books)

    turn, folder = 0, new_output_dir(spark, "vector-codes")

    def rewritten(df: DataFrame) -> DataFrame:
        nonlocal turn
        turn, path = turn + 1, f"{folder}/{turn % 2}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return spark.read.schema(state).parquet(path)

    if not length:
        return spark.createDataFrame([], coded), Books(np.zeros((parts, 0, 0), dtype=np.int64), np.zeros((parts, 0), dtype=bool))
    start = np.array([whole(np.array(r["embedding"]))[0] for r in first if len(r["embedding"]) == length], dtype=np.int64)
    entries = start.reshape(-1, parts, length // parts).swapaxes(0, 1)
    books = Books(entries, np.ones(entries.shape[:2], dtype=bool))
    table = rewritten(usable.where(F.size("embedding") == length).mapInArrow(cut, state))
    for _ in range(rounds):

        def step(batches: Iterator[pa.RecordBatch], books: Books = books) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if len(b):
                    _, entries, distances = nearest(b, books)
                    yield add(b, state, b.column("__cells"), binary(entries.astype(np.int8)), binary(distances))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if len(b):
                    cells, chosen = matrix(b.column("__cells"), np.int32, parts, -1), matrix(b.column("__entries"), np.int8, parts)
                    yield tx.batch(SUMS, *zip(*sums(cells, chosen, entries.shape[1])))

        table = rewritten(table.mapInArrow(step, state))
        found = table.mapInArrow(add_up, SUMS).groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        moved = books.entries.copy()
        for part, entry, place, total, n in found.collect():
            moved[part, entry, place] = total // n
        books = Books(moved, (moved != books.entries).any(axis=2))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                _, entries, distances = nearest(b, books)
                codes = [row.tobytes().hex() for row in entries.astype(np.uint8)]
                yield add(b, coded, pa.array(codes), pa.array(distances.sum(axis=1)))

    return table.mapInArrow(finish, coded), books
