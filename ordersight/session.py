"""Spark session settings for running the jobs on one machine.

On a cluster the session comes from the platform; these settings mirror what
the jobs expect: adaptive execution (runtime coalescing, skew-join splitting),
a UTC session zone and Arrow for the few pandas UDFs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def local_session(
    cores: str = "*",
    shuffle_partitions: int = 8,
    app_name: str = "ordersight",
    driver_memory: str = "8g",
) -> SparkSession:
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


TASK_INPUT = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def bound_task_input(spark: SparkSession, size: str = "16m") -> None:
    """Give a task at most about ``size`` of shuffled rows, unless the session sets its own.

    Adaptive execution merges partitions up to this size. Rows of the fact compress
    well: Spark's default of 64 MB takes over 1.5 GB of memory to join and count.
    """
    if spark.conf.get(TASK_INPUT, None) is None:
        spark.conf.set(TASK_INPUT, size)


PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_INPUT = 2 << 20


def deal_by_size(table: DataFrame) -> DataFrame:
    """Let shuffles have a partition for every 2 MB of the files of ``table``; the frame is returned as it is.

    Adaptive execution merges partitions but does not split those of most joins and
    aggregations, so with a fixed number of them a task's memory grows with the tables.
    The order lines of 2 MB take about 20 MB in a shuffle, joined to their orders.
    A higher number that the session has stays.
    """
    conf = table.sparkSession.conf
    size = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    wanted = -(-size // PARTITION_INPUT)
    if wanted > int(conf.get(PARTITIONS, None) or conf.get("spark.sql.shuffle.partitions")):
        conf.set(PARTITIONS, str(wanted))
    return table


def ensure_checkpoint_dir(spark: SparkSession, default_dir: str) -> str:
    """Use the session's checkpoint folder; set ``default_dir`` only when none is set."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        try:
            current = spark.sparkContext.getCheckpointDir()
        except Exception:
            current = None
    if current:
        return current
    spark.sparkContext.setCheckpointDir(default_dir)
    return spark.sparkContext.getCheckpointDir() or default_dir
