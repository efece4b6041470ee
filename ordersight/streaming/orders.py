"""Keeping the current orders, and figures derived from them, up to date from the change feed.

The feed is read as a stream. A stateful aggregation keeps, per order, the
change with the highest ``change_id`` seen so far, so a repeated row or a row
that arrives after a newer change of the same order never changes the state.
Each micro-batch's updated orders go to the idempotent batch log; the
current-orders table is the orders copy with the latest logged change per
order applied (deletes remove the order), exactly the batch
``apply_order_changes`` semantics. A stopped job restarts from its
checkpoint and converges to the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ..operators.upsert import apply_changes
from ..sources.schemas import ORDER_COLUMNS, ORDER_FIELDS, SOURCES
from ..sources.tables import replace_table
from .state_log import read_latest, run_to_log

LATEST_CHANGE_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("change_id", LongType()),
        StructField("deleted", BooleanType()),
        *[StructField(n, t) for n, t in ORDER_COLUMNS if n != "order_id"],
    ]
)


def latest_change_stream(
    spark: SparkSession, changes_path: str, columns: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Streaming aggregation: the newest change per order seen so far, with the given order columns."""
    feed = spark.readStream.schema(SOURCES["order_changes"].schema).parquet(changes_path)
    other = [c for c in columns if c != "order_id"]
    packed = F.struct(
        F.col("change_id").alias("change_id"),
        (F.col("op") == F.lit("delete")).alias("deleted"),
        *[F.col(c).alias(c) for c in other],
    )
    return (
        feed.groupBy("order_id")
        .agg(F.max(packed).alias("latest"))
        .select("order_id", *[F.col(f"latest.{c}").alias(c) for c in ["change_id", "deleted", *other]])
    )


def current_orders_from_log(
    spark: SparkSession, copy: DataFrame, log_dir: str, columns: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """The orders copy with the latest logged change per order applied."""
    logged = {"order_id", "change_id", "deleted", *columns}
    schema = StructType([f for f in LATEST_CHANGE_SCHEMA if f.name in logged])
    latest = read_latest(spark, log_dir, ["order_id"], schema)
    return apply_changes(
        copy,
        latest,
        ["order_id"],
        sequence=F.col("change_id"),
        deleted=F.col("deleted"),
        columns=columns,
    )


def stream_order_changes_upsert(
    spark: SparkSession, copy: DataFrame, changes_path: str, out_dir: str
) -> DataFrame:
    """Run the change stream (resuming from its checkpoint) and store the current orders."""
    run_to_log(
        latest_change_stream(spark, changes_path),
        f"{out_dir}/latest_changes",
        f"{out_dir}/checkpoint",
    )
    target = f"{out_dir}/current_orders"
    replace_table(current_orders_from_log(spark, copy, f"{out_dir}/latest_changes"), target)
    return spark.read.parquet(target)
