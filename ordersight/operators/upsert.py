"""Folding a change log into a keyed table (upsert with deletes)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dedup import pick_per_key


def apply_changes(
    current: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sequence: Column,
    deleted: Column,
    columns: Sequence[str],
) -> DataFrame:
    """The table with every key's newest change applied.

    For a key with changes, the change with the highest ``sequence`` decides
    whatever the order rows arrive in: if ``deleted`` is true the key is
    removed, otherwise its row becomes that change's ``columns``. Keys without
    changes keep their current row; a change may add a key. Repeated rows are
    harmless, and applying the same changes to the result again changes
    nothing.

    Both inputs are unioned, hash-partitioned on ``keys`` and reduced in one
    aggregation (current rows rank below every change), so the merge costs
    one shuffle and its output stays partitioned by ``keys`` for the joins
    that follow. A key has one current row and a handful of changes, so
    combining before the shuffle would save little; the sort-based reduction
    runs in parallel after it instead. Write the result to a new location,
    never over an input that is still being read.
    """
    keys = list(keys)
    values = [c for c in columns if c not in keys]
    base = current.select(
        *keys,
        F.lit(0).alias("__from_changes"),
        F.lit(None).cast("bigint").alias("__seq"),
        F.lit(False).alias("__deleted"),
        *values,
    )
    delta = changes.select(
        *keys,
        F.lit(1).alias("__from_changes"),
        sequence.cast("bigint").alias("__seq"),
        F.coalesce(deleted, F.lit(False)).alias("__deleted"),
        *values,
    )
    newest = pick_per_key(
        base.unionByName(delta).repartition(*keys),
        keys,
        rank=[F.col("__from_changes"), F.col("__seq")],
        columns=["__deleted", *values],
    )
    return newest.filter(~F.col("__deleted")).select(*columns)
