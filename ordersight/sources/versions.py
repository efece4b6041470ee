"""Stored tables that are replaced as a whole, and what they were made from.

A new version is written beside the one in use and only then announced, by one
small file that is added to a list. Readers follow the newest announcement, so a
run that stops anywhere leaves the earlier version in use, and the next run
writes over what was left half done. Two folders take turns, so no more than two
versions take up space. One run at a time may write a table; a frame read from
it must be used before the table is replaced a second time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from .tables import path_exists

ANNOUNCED = "turn long, made_from string"
PLACES = "place long, base string, newest timestamp, seen string"


def _last(spark: SparkSession, path: str, schema: str, order: str) -> Row | None:
    """The newest row of a list kept by ``_add``."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).orderBy(F.col(order).desc()).first()


def _add(spark: SparkSession, path: str, **values: Column) -> None:
    spark.range(1, numPartitions=1).select(*(c.alias(n) for n, c in values.items())).write.mode("append").parquet(path)


class Versions:
    """The versions of one stored table, or of several that change together, under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _newest(self) -> Row | None:
        return _last(self.spark, f"{self.path}/announced", ANNOUNCED, "turn")

    def _folder(self, turn: int) -> str:
        return f"{self.path}/{('first', 'second')[turn % 2]}"

    def current(self, made_from: str | None = None) -> str | None:
        """The folder in use; with ``made_from``, only if it was made from just that."""
        newest = self._newest()
        if newest is None or made_from not in (None, newest.made_from):
            return None
        return self._folder(newest.turn)

    def replace(self, write: Callable[[str], None], made_from: str = "") -> str:
        """Let ``write`` fill the folder not in use, then put it in use."""
        newest = self._newest()
        turn = newest.turn + 1 if newest else 0
        write(self._folder(turn))
        _add(self.spark, f"{self.path}/announced", turn=F.lit(turn).cast("long"), made_from=F.lit(made_from))
        return self._folder(turn)


def _files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Path, size and time of the files below ``paths``; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return files.select("path", "length", "modificationTime")


def _digest(files: DataFrame) -> Row:
    code = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    text = F.concat_ws("-", F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0)), F.hex(F.coalesce(code, F.lit(0))))
    return files.agg(text.alias("code"), F.max("modificationTime").alias("newest")).first()


def record_of(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short text that changes whenever a file below ``paths`` is added, removed or written again."""
    return _digest(_files(spark, paths)).code


def resumable_place(spark: SparkSession, path: str, base: Sequence[str], feed: str) -> str:
    """The folder below ``path`` where a stream over ``feed`` keeps its state and results.

    It stays the same while the feed only grows. If a file that the stream may have
    read was changed or removed, or the ``base`` tables were, the stream has to start
    again and gets a new folder.
    """
    base_record, files = record_of(spark, base), _files(spark, [feed])
    last = _last(spark, f"{path}/places", PLACES, "place")
    if last and last.base == base_record and last.seen == _digest(files.where(F.col("modificationTime") <= F.lit(last.newest))).code:
        return f"{path}/{last.place}"
    now, place = _digest(files), last.place + 1 if last else 0
    _add(
        spark,
        f"{path}/places",
        place=F.lit(place).cast("long"),
        base=F.lit(base_record),
        newest=F.lit(now.newest).cast("timestamp"),
        seen=F.lit(now.code),
    )
    return f"{path}/{place}"
