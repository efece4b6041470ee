"""An idempotent micro-batch sink and its reader.

A stateful streaming aggregation in update mode emits, per micro-batch, the
new running value of every key it touched. The sink writes each micro-batch
to its own ``batch_id=<n>`` folder with an overwrite, so a batch replayed
after a restart (Structured Streaming replays the last uncommitted batch from
its checkpoint) replaces its own output instead of adding to it. The reader
keeps, per key, the row of the highest batch id: the latest running value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.dedup import pick_per_key
from ..sources.tables import path_exists


def batch_log_writer(log_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")

    return write


def run_to_log(
    stream: DataFrame, log_dir: str, checkpoint_dir: str, output_mode: str = "update"
) -> None:
    """Process everything available now, resuming from ``checkpoint_dir`` if it exists."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_log_writer(log_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_latest(
    spark: SparkSession, log_dir: str, keys: Sequence[str], schema: StructType
) -> DataFrame:
    """The latest emitted row per key across all logged micro-batches."""
    if not path_exists(spark, log_dir):  # no batch has been logged yet
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(log_dir)
    columns = [f.name for f in schema.fields]
    return pick_per_key(log, keys, rank=[F.col("batch_id")], columns=columns).select(*columns)


def stream_glob(source_dir: str, table: str) -> str:
    """A path pattern the file stream source can watch for one exported table.

    The pattern matches ``<table>.parquet`` itself; a folder of such exports
    can be passed instead wherever a stream path is accepted.
    """
    return f"{source_dir.rstrip('/')}/{table[:-1]}[{table[-1]}].parquet"
