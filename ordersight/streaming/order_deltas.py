"""Per-day and per-status order figures, kept current from the change stream.

A stateful aggregation keeps each order's newest change, and every micro-batch
logs the orders that it changed, so a batch costs work in proportion to its own
rows and late or repeated changes have no effect. In the figures an order's
newest change takes the place of its copied row: the order leaves its old day and
status and counts under the new ones, or no longer at all if it was deleted. A
stopped job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .orders import current_orders_from_log, latest_change_stream
from .state_log import run_to_log

COUNTED = ["order_id", "order_timestamp", "status", "total"]


def live_orders(spark: SparkSession, copy: DataFrame, changes_path: str, out_dir: str) -> DataFrame:
    """What the figures need of every current order, after all changes that have arrived."""
    log_dir = f"{out_dir}/newest_changes/log"
    changes = latest_change_stream(spark, changes_path, COUNTED)
    run_to_log(changes, log_dir, f"{out_dir}/newest_changes/checkpoint")
    return current_orders_from_log(spark, copy, log_dir, COUNTED)


def stream_daily_revenue(
    spark: SparkSession, copy: DataFrame, changes_path: str, out_dir: str
) -> DataFrame:
    """Live completed orders and order revenue per day, kept from the change stream."""
    orders = live_orders(spark, copy, changes_path, out_dir)
    return (
        orders.filter((F.col("status") == F.lit("completed")) & F.col("order_timestamp").isNotNull())
        .groupBy(F.to_date("order_timestamp").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("completed_orders"),
            F.sum("total").cast("decimal(18,2)").alias("order_revenue"),
        )
    )


def stream_status_counts(
    spark: SparkSession, copy: DataFrame, changes_path: str, out_dir: str
) -> DataFrame:
    """Running count of current orders per status, kept from the change stream."""
    orders = live_orders(spark, copy, changes_path, out_dir)
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
