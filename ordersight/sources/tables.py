"""Reading source tables and writing stored tables.

Sources are Parquet exports of the operational tables, one ``<name>.parquet``
per table under a source folder. They are always read with the declared
schema (names, not positions, decide which column is which), so Catalyst can
prune columns and push filters into the Parquet scan.

Stored tables (raw layer, marts, quarantine) are plain Parquet folders that a
run replaces in full. Spark's file committer only publishes a job's files when
the job succeeds, and an overwrite always clears the target first, so a run
that is stopped and started again never leaves partial or stale output behind.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import bound_task_input, deal_by_size
from .schemas import SOURCES, TableSpec

CODEC = "zstd"  # for stored tables


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name and cast them to their declared types.

    A column the frame lacks comes back as a typed null column, so a narrower
    export still lands under the full schema.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def extract_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one source table with its declared schema.

    The Parquet reader matches the declared columns by name and returns them
    with the declared types (a column missing from the files reads as NULL),
    so no further projection is needed.
    """
    spec: TableSpec = SOURCES[table]
    return deal_by_size(spark.read.schema(spec.schema).parquet(source_path(source_dir, table)))


def extract_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a source table straight from the operational database.

    The read is split into ``num_partitions`` key ranges of the table's first
    column, so executors pull disjoint slices in parallel and no row passes
    through the Spark driver.
    """
    spec = SOURCES[table]
    df = spark.read.jdbc(
        url,
        table,
        column=spec.key,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    return conform_schema(df, spec.schema)


class Sources:
    """Lazy accessor for the source tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        bound_task_input(spark)
        self.spark = spark
        self.source_dir = source_dir

    def __getitem__(self, table: str) -> DataFrame:
        return extract_table(self.spark, self.source_dir, table)


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for durable intermediate data.

    It is the session's ``spark.checkpoint.dir``; every executor can reach it,
    unlike a machine-local temporary folder. A session without one falls back
    to its table warehouse folder (``spark.sql.warehouse.dir``), which a
    cluster also places on shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared storage root for one run's outputs."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    sort_within: list[str] | None = None,
) -> None:
    """Replace the whole stored table at ``path`` with ``df``.

    With ``partition_by`` every partition is rewritten and partitions without
    rows disappear (static overwrite). Each task writes a file of its own into every
    partition that it has rows for, so wide rows are not shuffled once more only to
    be gathered. Each file is sorted for min/max skipping.
    """
    order = [partition_by] if partition_by else []
    order += sort_within or []
    writer_df = df.sortWithinPartitions(*order) if order else df
    w = writer_df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", CODEC)
    if partition_by is not None:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def full_refresh(df: DataFrame, path: str, skip_if_empty: bool = False) -> bool:
    """Replace the table at ``path`` with ``df``; with ``skip_if_empty`` an empty ``df`` changes nothing.

    Returns whether the table was written. The emptiness check reads at most
    one row.
    """
    if skip_if_empty and df.isEmpty():
        return False
    replace_table(df, path)
    return True


def replace_partitions(
    df: DataFrame, path: str, partition_by: str, sort_within: list[str] | None = None
) -> None:
    """Rewrite only the partitions that ``df`` has rows for; others stay as they are."""
    order = [partition_by] + list(sort_within or [])
    (
        df.sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", CODEC)
        .partitionBy(partition_by)
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the folder is there; any other failure to read it is an error."""
    try:
        spark.read.schema("x int").parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a stored table with its schema; an empty table reads as no rows."""
    return deal_by_size(spark.read.schema(schema).parquet(path))
