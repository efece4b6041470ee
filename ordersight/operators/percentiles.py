"""Exact and approximate percentiles as aggregate expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(col: str, q: float) -> Column:
    """Nearest-rank percentile: the smallest value v with at least q of the values <= v.

    ``percentile_disc`` keeps a value -> count map per group and merges the
    maps map-side, so its memory grows with the number of distinct values of
    the group, not with its rows. NULL values are ignored; an empty group
    gives NULL.
    """
    return F.expr(f"percentile_disc({float(q)!r}) WITHIN GROUP (ORDER BY `{col}`)").cast("double")


def join_on_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; the keys come from ``left``."""
    renamed = right.select(*(F.col(c).alias(f"__right_{c}") if c in keys else F.col(c) for c in right.columns))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"__right_{c}")) for c in keys))
    return left.join(renamed, same, how).drop(*(f"__right_{c}" for c in keys))


def nearest_ranks(
    counts: DataFrame, keys: Sequence[str], value: str, wanted: Mapping[str, float], widths: Sequence[float]
) -> DataFrame:
    """Nearest-rank percentiles per group, found range by range.

    ``counts`` has the group ``keys``, a numeric ``value`` and ``n``, the rows
    that hold it. ``wanted`` maps the name of each result column to its share.
    Values are first counted in ranges of ``widths[0]``, then only the range
    that holds the wanted rank is counted in finer ones, and ranks are taken
    inside the last. So a task sees the ranges of a group, or the values of one
    narrow range, never all distinct values of a group. NULL values are
    ignored; groups without any other have no row.
    """
    levels = [f"__range_{i}" for i in range(len(widths))] + ["__value"]
    ranges = [F.floor(F.col(value) / F.lit(float(w))).alias(c) for w, c in zip(widths, levels)]
    known = counts.filter(F.col(value).isNotNull()).select(*keys, *ranges, F.col(value).alias("__value"), "n")
    picked = None
    for depth, level in enumerate(levels):
        sums = known.groupBy(*keys, *levels[: depth + 1]).agg(F.sum("n").alias("__n"))
        if picked is None:
            total = F.sum("__n").over(Window.partitionBy(*keys))
            ranks = [F.struct(F.lit(c).alias("name"), F.ceil(total * F.lit(float(q))).alias("rank")) for c, q in wanted.items()]
            sums = sums.withColumn("__want", F.array(*ranks)).withColumn("__upto", F.sum("__n").over(Window.partitionBy(*keys).orderBy(level)))
            sums = sums.select("*", F.inline("__want").alias("__name", "__rank")).drop("__want")
        else:
            inside = [*keys, *levels[:depth]]
            sums = join_on_groups(sums, picked, inside)
            sums = sums.withColumn("__upto", F.sum("__n").over(Window.partitionBy(*inside, "__name").orderBy(level)))
        before = F.col("__upto") - F.col("__n")
        # The rank of a share of 0 is that of the lowest value.
        rank = F.greatest("__rank", F.lit(1))
        picked = sums.filter((before < rank) & (rank <= F.col("__upto"))).select(
            *keys, *levels[: depth + 1], "__name", (rank - before).alias("__rank")
        )
    found = [F.max(F.when(F.col("__name") == c, F.col("__value"))).cast("double").alias(c) for c in wanted]
    return picked.groupBy(*keys).agg(*found)


def approx_quantile(col: str, q: float, accuracy: int = 10_000) -> Column:
    """Approximate quantile with a rank error of about 1/accuracy (Greenwald-Khanna)."""
    return F.percentile_approx(F.col(col), F.lit(q), F.lit(accuracy)).cast("double")
