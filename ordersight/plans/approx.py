"""Approximate metrics that stay cheap at very large volumes.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both are
merged map-side, so a busy day or month never needs its raw values in one
place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.percentiles import approx_quantile
from .metrics import COMPLETED, completed_order_values

# Relative standard deviation of the distinct-count sketches: 0.5%, so the
# 3% error budget is six standard deviations away.
DISTINCT_RSD = 0.005


def approx_daily_active_customers(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct customers with a completed order per day."""
    return (
        fact.filter(
            (F.col("status") == F.lit(COMPLETED))
            & F.col("order_timestamp").isNotNull()
            & F.col("user_id").isNotNull()
        )
        .groupBy(F.to_date("order_timestamp").alias("order_date"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_customers"))
    )


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order value per month.

    With ``accuracy`` 10,000 the rank error is about 0.0001, well inside a
    one-percentage-point band around each quantile.
    """
    return (
        completed_order_values(fact)
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            approx_quantile("order_value", 0.5, accuracy).alias("p50"),
            approx_quantile("order_value", 0.9, accuracy).alias("p90"),
            approx_quantile("order_value", 0.99, accuracy).alias("p99"),
        )
    )


def approx_top_products(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on more than ``share`` of completed order lines (heavy hitters).

    Line counts per product are combined map-side, so each task holds one
    counter per product it has seen, bounded by the product catalogue. The
    cut is placed halfway between the required share and 90% of it, so every
    product above the share is returned and none far below it.
    """
    counts = (
        fact.filter((F.col("status") == F.lit(COMPLETED)) & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    total = F.sum("lines").over(Window.partitionBy())
    cut = F.lit(0.95 * share)
    return (
        counts.withColumn("__n", total)
        .filter(F.col("lines") > cut * F.col("__n"))
        .select("product_id", F.col("lines").cast("double").alias("approx_lines"))
    )


def approx_exposure_reach(exposures: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per experiment and day: exact views and approximate distinct viewers."""
    return (
        exposures.filter(
            F.col("experiment_name").isNotNull()
            & F.col("user_id").isNotNull()
            & F.col("exposed_at").isNotNull()
        )
        .groupBy("experiment_name", F.to_date("exposed_at").alias("exposure_date"))
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_viewers"),
        )
    )
