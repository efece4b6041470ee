"""Feature views read as a stream: first exposure per user and hourly view counts.

No watermark is set, because no view may be dropped for arriving late; the
state therefore holds one row per (experiment, user), or per (experiment,
hour, user) for the hourly counts, which is exactly the size of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ..sources.schemas import SOURCES
from ..sources.tables import replace_table
from .state_log import read_latest, run_to_log

FIRST_EXPOSURE_SCHEMA = StructType(
    [
        StructField("experiment_name", StringType()),
        StructField("user_id", LongType()),
        StructField("first_exposed_at", TimestampNTZType()),
        StructField("exposures", LongType()),
    ]
)

HOURLY_VIEWER_SCHEMA = StructType(
    [
        StructField("experiment_name", StringType()),
        StructField("window_start", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("views", LongType()),
    ]
)


def _views(spark: SparkSession, exposures_path: str) -> DataFrame:
    return spark.readStream.schema(SOURCES["experiment_exposures"].schema).parquet(exposures_path)


def stream_exposure_dedup(spark: SparkSession, exposures_path: str, out_dir: str) -> DataFrame:
    """Each user's first exposure per experiment, kept from the view stream."""
    firsts = (
        _views(spark, exposures_path)
        .filter(F.col("user_id").isNotNull() & F.col("experiment_name").isNotNull())
        .groupBy("experiment_name", "user_id")
        .agg(
            F.min("exposed_at").alias("first_exposed_at"),
            F.count(F.lit(1)).alias("exposures"),
        )
    )
    log_dir = f"{out_dir}/first_exposures_log"
    run_to_log(firsts, log_dir, f"{out_dir}/checkpoint")
    target = f"{out_dir}/first_exposures"
    replace_table(
        read_latest(spark, log_dir, ["experiment_name", "user_id"], FIRST_EXPOSURE_SCHEMA), target
    )
    return spark.read.parquet(target)


def stream_exposure_counts_hourly(
    spark: SparkSession, exposures_path: str, out_dir: str
) -> DataFrame:
    """Views and distinct viewers per experiment and event-time hour, from the view stream."""
    per_viewer = (
        _views(spark, exposures_path)
        .filter(F.col("exposed_at").isNotNull())
        .groupBy("experiment_name", F.window("exposed_at", "1 hour"), "user_id")
        .agg(F.count(F.lit(1)).alias("views"))
        .select(
            "experiment_name",
            F.col("window.start").cast("timestamp_ntz").alias("window_start"),
            "user_id",
            "views",
        )
    )
    log_dir = f"{out_dir}/hourly_viewers_log"
    run_to_log(per_viewer, log_dir, f"{out_dir}/checkpoint")
    latest = read_latest(
        spark, log_dir, ["experiment_name", "window_start", "user_id"], HOURLY_VIEWER_SCHEMA
    )
    target = f"{out_dir}/hourly_exposure_counts"
    replace_table(
        latest.groupBy("experiment_name", "window_start").agg(
            F.sum("views").cast("bigint").alias("views"),
            F.count("user_id").alias("viewers"),
        ),
        target,
    )
    return spark.read.parquet(target)
