"""Packing texts into training sequences of a fixed length, by length patterns.

Only the number of pieces of each length decides how well they pack, and that
histogram has no more entries than a sequence has places. So the plan is made on
it: patterns of up to three pieces that fill a sequence exactly are enumerated,
non-negative least squares finds how often each must repeat to use up the
histogram, and what rounding leaves is packed best fit. Spark then deals the
pieces of each length to the places that the plan has for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ordersight.llm.storage import stored

FIT_STEPS = 200


def patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All sets of one to three of the lengths that fill a sequence: three rows, descending, 0 for none."""
    there = np.zeros(capacity + 1, dtype=bool)
    there[lengths] = there[0] = True
    largest, second = np.meshgrid(np.flatnonzero(there), np.flatnonzero(there), indexing="ij")
    third = capacity - largest - second
    fits = (largest > 0) & (second <= largest) & (third >= 0) & (third <= second)
    found = np.stack([largest[fits], second[fits], third[fits]])
    return found[:, there[found[2]]]


def fit(found: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to repeat each pattern: non-negative least squares against the histogram.

    Projected gradient steps with momentum. A pattern's place with length 0 counts nothing.
    """
    size = len(histogram)

    def used(repeats: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(column, repeats, size) for column in found)
        total[0] = 0
        return total

    def slope(left: np.ndarray) -> np.ndarray:
        return left[found[0]] + left[found[1]] + left[found[2]]

    if not found.size:
        return np.zeros(0)
    scale = slope(used(np.ones(found.shape[1]))).max()  # bounds the largest eigenvalue of the least-squares matrix
    repeats = ahead = np.zeros(found.shape[1])
    momentum = 1.0
    for _ in range(FIT_STEPS):
        after = np.maximum(0, ahead + slope(histogram - used(ahead)) / scale)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = after + (momentum - 1) / faster * (after - repeats)
        repeats, momentum = after, faster
    return repeats


def plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns and how often each repeats, using every piece of the histogram once.

    ``counts`` has the number of pieces of each length from 1 to ``capacity``. Where
    large pieces are so many that not all sequences can be full, patterns of three
    would use up the small ones too fast, so patterns of two are tried as well.
    """
    return min((plan_with(counts, capacity, most) for most in (3, 2)), key=lambda made: sum(times for _, times in made))


def plan_with(counts: dict[int, int], capacity: int, most: int) -> list[tuple[list[int], int]]:
    """A plan from patterns of at most ``most`` pieces, and best fit for the rest.

    Fractions of repeats are carried over to the next pattern, which has nearly
    the same lengths, so that rounding loses none.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    left[list(counts)] = list(counts.values())
    made = []
    # A piece of more than half a sequence needs one of its own, so these choose their company first.
    for large in (True, False):
        found = patterns(np.flatnonzero(left), capacity)
        found = found[:, ((2 * found[0] > capacity) == large) & (most >= (found > 0).sum(axis=0))]
        whole = np.diff(np.floor(np.cumsum(fit(found, left)) + 1e-6), prepend=0).astype(np.int64)
        for i in np.flatnonzero(whole).tolist():
            pattern = [x for x in found[:, i].tolist() if x]
            times = min(int(whole[i]), *(int(left[x]) // pattern.count(x) for x in pattern))
            if times:
                made.append((pattern, times))
                np.subtract.at(left, pattern, times)
    while left.any():
        pattern, room, free = [], capacity, left.copy()
        while room and (fits := np.flatnonzero(free[: room + 1])).size:
            best = int(fits[-1])
            take = min(int(free[best]), room // best)
            pattern += [best] * take
            free[best] -= take
            room -= best * take
        times = min(int(left[x]) // pattern.count(x) for x in set(pattern))
        made.append((pattern, times))
        np.subtract.at(left, pattern, times)
    return made


def runs(made: list[tuple[list[int], int]]) -> np.ndarray:
    """Where the pieces of each length go, in runs of consecutive pieces.

    Columns, in order of the first two: length, the first piece of the run, its sequence and its
    offset there. Later pieces of a run go to the same offset of later sequences.
    """
    dealt: dict[int, int] = {}
    found, sequence = [], 0
    for pattern, times in made:
        offset = 0
        for length in pattern:
            start = dealt.get(length, 0)
            found.append((length, start, sequence, offset))
            dealt[length] = start + times
            offset += length
        sequence += times
    return np.array(sorted(found), dtype=np.int64).reshape(-1, 4)


def places(table: np.ndarray, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the n-th pieces of the given lengths."""
    run = np.searchsorted((table[:, 0] << 44) | table[:, 1], (length << 44) | nth, "right") - 1
    return table[run, 2] + nth - table[run, 1], table[run, 3]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence and a place there, in about as few sequences as possible.

    ``pieces`` has an integer ``length`` from 1 to ``capacity``; anything else is
    an error. Its other columns are kept, and ``sequence_id`` (from 0) and
    ``offset`` (without gaps, from 0) are added after them; of these two names, own
    columns are replaced. Rows are never dropped or merged, repeated ones neither;
    no rows give no rows.

    The plan goes through Spark's driver: it is bounded by ``capacity``, whatever
    the number of pieces. Pieces are counted where they lie, so none of a very
    frequent length have to meet in one task.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    numbers = StructType([StructField("__part", IntegerType()), StructField("__nth", LongType())])
    place = StructType([StructField("sequence_id", LongType()), StructField("offset", IntegerType())])

    def count_off(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the pieces of each length within this task."""
        seen = np.zeros(capacity + 1, dtype=np.int64)
        part = TaskContext.get().partitionId()
        for b in batches:
            length = b.column("length").to_numpy(zero_copy_only=False)
            if len(length) and not (length.min() >= 1 and length.max() <= capacity):
                raise ValueError(f"lengths must be from 1 to {capacity}")
            order = np.argsort(length, kind="stable")
            ranked = length[order].astype(np.int64)
            nth = np.empty(len(length), dtype=np.int64)
            nth[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(ranked, minlength=capacity + 1)
            yield add(b, numbers, np.full(len(length), part, dtype=np.int32), nth)

    def add(b: pa.RecordBatch, schema: StructType, *columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*b.columns, *map(pa.array, columns)], [*b.schema.names, *schema.names])

    numbered = stored(pieces.mapInArrow(count_off, StructType([*pieces.schema.fields, *numbers])), "pieces")
    in_part = numbered.groupBy("__part", "length").agg(F.count(F.lit(1)).alias("__n"))
    counts = dict(in_part.groupBy("length").agg(F.sum("__n")).collect())
    before = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = in_part.select("__part", "length", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    shared = pieces.sparkSession.sparkContext.broadcast(runs(plan(counts, capacity)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length = b.column("length").to_numpy(zero_copy_only=False).astype(np.int64)
            sequence, offset = places(shared.value, length, b.column("__nth").to_numpy(zero_copy_only=False))
            yield add(b.select(columns), place, sequence, offset.astype(np.int32))

    placed = numbered.join(starts, ["__part", "length"]).withColumn("__nth", F.col("__nth") + F.col("__start"))
    return placed.select(*columns, "__nth").mapInArrow(deal, StructType([*pieces.schema.fields, *place]))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id`` and ``ids``, the pieces' ``ids`` joined in their order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids")
    )
