"""Row selection by key: collapsing copies and choosing one row per key.

Both operators are aggregations, so Spark combines rows map-side before
the shuffle. A key that holds a large share of all rows is reduced to one row
per task before it moves, instead of being sorted and scanned in one task as
a window over that key would be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expr import ntz_micros


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables whose repeated keys are exact copies."""
    return df.dropDuplicates(list(keys))


def distinct_given_repeated(df: DataFrame, key: str, repeated: DataFrame) -> DataFrame:
    """``distinct_by_key`` where few keys repeat: only their rows are shuffled.

    ``repeated`` holds these keys in its one column and is broadcast.
    """
    again = df[key].eqNullSafe(repeated[repeated.columns[0]])
    copies = df.join(F.broadcast(repeated), again, "left_semi")
    return df.join(F.broadcast(repeated), again, "left_anti").unionByName(distinct_by_key(copies, [key]))


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    rank: Sequence[Column],
    columns: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Keep, per key, the row whose ``rank`` tuple is the largest.

    ``rank`` is compared lexicographically; build it so the wanted row ranks
    highest (negate a time to pick the earliest, map NULL to a sentinel to put
    it last). Ties on the whole rank tuple pick the larger remaining columns,
    which makes the choice deterministic. With ``count_as`` the number of rows
    per key is added.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    rank_names = [f"__r{i}" for i in range(len(rank))]
    packed = F.struct(
        *[r.alias(n) for r, n in zip(rank, rank_names)],
        *[F.col(c).alias(c) for c in columns],
    )
    aggs = [F.max(packed).alias("__best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    picked = [F.col(f"__best.{c}").alias(c) for c in columns]
    extra = [F.col(count_as)] if count_as else []
    return out.select(*keys, *picked, *extra)


def earliest_first(ts: Column) -> list[Column]:
    """Rank that prefers the earliest non-null time, NULL after every time."""
    return [
        F.when(ts.isNull(), F.lit(0)).otherwise(F.lit(1)),
        F.when(ts.isNull(), F.lit(0)).otherwise(-ntz_micros(ts)),
    ]
