"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession

from ordersight.sources.tables import new_output_dir


def release(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so once the driver drops its references to them. Its event queues
    hold on to the last query until another one follows, and what that query
    refers to goes with the second collection only.
    """
    gc.collect()
    spark.range(8, numPartitions=8).write.format("noop").mode("overwrite").save()
    for _ in range(2):
        time.sleep(0.1)
        spark.sparkContext._jvm.System.gc()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back.

    It cuts the lineage: what follows reads the files, also after executors are
    lost, and does not run the earlier steps again.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    release(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)
