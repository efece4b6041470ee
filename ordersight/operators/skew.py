"""Joins that spread a few very frequent keys over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How many of the most frequent keys are salted, and over how many buckets.
HOT_KEYS = 100
SALT_BUCKETS = 32


def top_keys(keys: DataFrame, key: str, n: int = HOT_KEYS) -> DataFrame:
    """The ``n`` most frequent non-null values of ``key`` (ties by value), as a one-column frame.

    A map-side combined count followed by a top-k, so it holds at most ``n``
    rows and is safe to broadcast.
    """
    counts = keys.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return counts.orderBy(F.col("__n").desc(), F.col(key)).limit(n).select(key)


def join_salting_hot_keys(
    big: DataFrame,
    small: DataFrame,
    key: str,
    hot: DataFrame,
    spread_by: Sequence[str],
    how: str = "left",
    buckets: int = SALT_BUCKETS,
    unique_small: bool = True,
) -> DataFrame:
    """``big.join(small, key, how)`` with the rows of ``hot`` keys spread over ``buckets`` tasks.

    ``small`` has at most one row per key (or, with ``unique_small=False``, a
    few rows per key) and ``hot`` at most a few hundred keys. Rows of ``big`` with a hot key get a salt from hashing
    ``spread_by``; the matching rows of ``small`` are copied once per salt,
    so the join on (key, salt) sends a hot key to ``buckets`` partitions
    instead of one. Other keys keep salt 0 and are joined as usual.

    ``small`` is re-aggregated on (key, salt), so it stays provably unique on
    the join keys: when no column of ``small`` is used downstream, Catalyst
    removes the join together with the salting.
    """
    flag = F.broadcast(hot.select(key, F.lit(True).alias("__hot")))
    salted_big = big.join(flag, key, "left").withColumn(
        "__salt",
        F.when(
            F.col("__hot"), F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets))
        ).otherwise(F.lit(0).cast("bigint")),
    ).drop("__hot")
    values = [c for c in small.columns if c != key]
    replicated = small.join(flag, key, "left").withColumn(
        "__salt",
        F.explode(
            F.when(
                F.col("__hot"), F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint"))
            ).otherwise(F.array(F.lit(0).cast("bigint")))
        ),
    )
    if unique_small:
        salted_small = replicated.groupBy(key, "__salt").agg(*[F.first(c).alias(c) for c in values])
    else:
        salted_small = replicated.drop("__hot")
    return salted_big.join(salted_small, [key, "__salt"], how).drop("__salt")
