"""Jobs that store tables: the raw layer, the marts and their incremental refresh.

Every stored table is replaced as a whole on each run, by a version written
beside the one in use (or, for the incremental refresh, exactly the month
partitions it touches), so a rerun, or a run restarted after being stopped at
any point, leaves the same tables.
Marts are built from the stored raw layer, which also cuts the lineage: a
lost executor recomputes from the raw files, not from the sources.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators.dedup import distinct_by_key, distinct_given_repeated
from ..session import bound_task_input
from ..sources.schemas import SOURCES
from ..sources.tables import (
    Sources,
    extract_table,
    new_output_dir,
    path_exists,
    read_stored,
    replace_partitions,
    replace_table,
    source_path,
)
from ..sources.versions import Versions, record_of, resumable_place
from .changes import CURRENT_ORDERS_SQL, apply_order_changes, order_history, order_versions
from ..functions.expr import month_key
from .marts import COPY_FACT_SQL, FACT_SCHEMA, FACT_SORT, FCT_ORDER_ITEMS_SQL, build_fact, fct_order_items, placed_orders
from .metrics import daily_revenue
from .staging import STG_USERS_SQL, dim_users

RAW_LOAD_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("rows_read", LongType(), False),
        StructField("rows_written", LongType(), False),
    ]
)

NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without a month
FEW_KEYS = 1_000_000  # so many can be broadcast


@dataclass(frozen=True)
class Layout:
    """Where one deployment keeps its stored tables, each in a folder of versions."""

    root: str

    def raw(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def mart(self, name: str) -> str:
        return f"{self.root}/marts/{name}"


def one_row_per_key(source: DataFrame, key: str) -> DataFrame:
    """The table without repeated rows; its keys are counted first, as most tables repeat few or none."""
    spark = source.sparkSession
    path = new_output_dir(spark, "repeated-keys")
    counts = source.groupBy(F.col(key).alias("repeated")).agg(F.count(F.lit(1)).alias("n"))
    counts.where("n > 1").select("repeated").write.parquet(path)
    repeated = spark.read.schema("repeated long").parquet(path)
    if repeated.count() > FEW_KEYS:
        return distinct_by_key(source, [key])
    return distinct_given_repeated(source, key, repeated)


def raw_load(
    spark: SparkSession, source_dir: str, layout: Layout, parallel_tables: int = 4
) -> DataFrame:
    """Copy the eight source tables into a typed raw layer, one row per key.

    Each table is read with its declared schema, reduced to one row per key
    (repeated keys are exact copies) and stored in place of the previous
    contents. An empty extract leaves its raw table as it was. Returns one
    row per table with the rows read and the rows the raw table now holds.
    """

    def load(name: str) -> tuple[str, int, int]:
        spec = SOURCES[name]
        source = extract_table(spark, source_dir, name)
        rows_read = source.count()
        if rows_read:
            rows = one_row_per_key(source, spec.key)
            Versions(spark, layout.raw(name)).replace(lambda path: replace_table(rows, path))
        return name, rows_read, RawSources(spark, layout)[name].count()

    # The tables are independent, so their jobs are submitted concurrently;
    # the threads only submit jobs, the rows stay on the executors.
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        counts = list(pool.map(load, SOURCES))
    return spark.createDataFrame(counts, RAW_LOAD_SCHEMA)


class RawSources(Sources):
    """The stored raw layer, read like a source folder."""

    def __init__(self, spark: SparkSession, layout: Layout):
        super().__init__(spark, layout.root)
        self.layout = layout

    def __getitem__(self, table: str) -> DataFrame:
        path, schema = Versions(self.spark, self.layout.raw(table)).current(), SOURCES[table].schema
        if path is None:  # no extract has had rows yet
            return self.spark.createDataFrame([], schema)
        return read_stored(self.spark, path, schema)


def sources_record(spark: SparkSession, source_dir: str) -> str:
    """A text that changes whenever one of the source tables does."""
    return record_of(spark, [source_path(source_dir, name) for name in SOURCES])


def store_mart(
    df: DataFrame, layout: Layout, name: str, made_from: str = "", partition_by: str | None = None, sort_within: list[str] | None = None
) -> DataFrame:
    """Replace a stored table and return it as read back."""
    spark, schema = df.sparkSession, df.schema
    path = Versions(spark, layout.mart(name)).replace(lambda path: replace_table(df, path, partition_by, sort_within), made_from)
    return read_stored(spark, path, schema)


def store_dim_users(spark: SparkSession, users: DataFrame, layout: Layout) -> DataFrame:
    """Replace the stored user dimension and return it as read back."""
    return store_mart(dim_users(users), layout, "dim_users", sort_within=["user_id"])


def store_fact(spark: SparkSession, fact: DataFrame, layout: Layout, made_from: str = "") -> DataFrame:
    """Replace the stored fact, partitioned by month and sorted within files."""
    return store_mart(fact, layout, "fct_order_items", made_from, "order_month", FACT_SORT)


def store_order_history(spark: SparkSession, source_dir: str, layout: Layout) -> DataFrame:
    """Add the order versions not stored yet to those that are, and return the whole history.

    The stored table only grows, by the rows that are new in the feed: a rerun, or a
    run after one that was stopped, adds what is missing and nothing else. A new copy
    of the orders, or a feed whose earlier files changed, starts a new table.
    """
    paths = {name: source_path(source_dir, name) for name in ("food_orders", "order_changes")}
    path = f"{resumable_place(spark, layout.mart('order_versions'), [paths['food_orders']], paths['order_changes'])}/versions"
    src = Sources(spark, source_dir)
    versions = order_versions(src["food_orders"], src["order_changes"])
    known, key = path_exists(spark, path), ["order_id", "op", "sequence"]
    new = versions.join(read_stored(spark, path, versions.schema).select(*key), key, "left_anti") if known else versions
    new.write.mode("append").parquet(path)
    return order_history(read_stored(spark, path, versions.schema))


def fact_path(spark: SparkSession, layout: Layout, made_from: str | None = None) -> str | None:
    """Where the stored fact is; with ``made_from``, only if it was made from just these sources."""
    return Versions(spark, layout.mart("fct_order_items")).current(made_from)


def current_fact(spark: SparkSession, source_dir: str, layout: Layout) -> DataFrame:
    """The fact of the present sources: as stored if they have not changed since, else built from them."""
    if fact_path(spark, layout) and fact_path(spark, layout, sources_record(spark, source_dir)):
        return read_fact(spark, layout)
    return fct_order_items(Sources(spark, source_dir))


def ensure_fact(spark: SparkSession, source_dir: str, layout: Layout) -> None:
    """Store the fact anew, unless the stored one was made from the present sources."""
    record = sources_record(spark, source_dir)
    if not fact_path(spark, layout, record):
        store_fact(spark, fct_order_items(Sources(spark, source_dir)), layout, record)


def build_marts(spark: SparkSession, source_dir: str, layout: Layout) -> DataFrame:
    """Raw load, change apply, staging and both marts in one run.

    Returns one row per stored mart and month: the user dimension's row
    count (month NULL) and the fact's row count per stored month.
    """
    record = sources_record(spark, source_dir)
    loaded = raw_load(spark, source_dir, layout)
    raw = RawSources(spark, layout)
    dim = store_dim_users(spark, raw["users"], layout)
    # After an empty extract the raw layer holds more than the sources do.
    complete = loaded.where("rows_read = 0 AND rows_written > 0").isEmpty()
    fact = store_fact(spark, fct_order_items(raw), layout, record if complete else "")
    dim_count = dim.agg(
        F.lit("dim_users").alias("mart"),
        F.lit(None).cast("int").alias("order_month"),
        F.count(F.lit(1)).alias("row_count"),
    )
    fact_counts = fact.groupBy("order_month").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("fct_order_items").alias("mart"), "order_month", "row_count"
    )
    return dim_count.unionByName(fact_counts)


def read_fact(
    spark: SparkSession, layout: Layout, start_date: str | None = None, end_date: str | None = None
) -> DataFrame:
    """The stored fact; with an inclusive date range, only the overlapping months are scanned.

    The range is applied both to the ``order_month`` partition column (which
    prunes folders) and to ``order_timestamp`` (which Parquet statistics can
    use); Catalyst would not derive the month condition from the timestamp
    on its own.
    """
    path = fact_path(spark, layout)
    if path is None:
        raise FileNotFoundError(f"no fact is stored under {layout.root}")
    bound_task_input(spark)
    fact = read_stored(spark, path, FACT_SCHEMA)
    if start_date is None and end_date is None:
        return fact
    start = start_date or "0001-01-01"
    end = end_date or "9999-12-31"
    first = int(start[:4]) * 100 + int(start[5:7])
    last = int(end[:4]) * 100 + int(end[5:7])
    return fact.filter(
        F.col("order_month").between(first, last)
        & (F.col("order_timestamp") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("order_timestamp") < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz"))
    )


def daily_revenue_window(
    spark: SparkSession, layout: Layout, start_date: str, end_date: str
) -> DataFrame:
    """Daily revenue for a date range from the stored fact, scanning only overlapping months."""
    return daily_revenue(read_fact(spark, layout, start_date, end_date))


def touched_months(src: Sources) -> DataFrame:
    """Months (NULL included) holding an order that appears in the change feed, before or after.

    A changed order is what its newest change says, so the feed alone tells where it is after.
    """
    changes = src["order_changes"]
    month = month_key("order_timestamp").alias("order_month")
    before = src["food_orders"].select("order_id", month).join(changes.select("order_id").distinct(), "order_id", "left_semi")
    after = apply_order_changes(src["food_orders"].limit(0), changes).select(month)
    return before.select("order_month").unionByName(after).distinct()


def clear_partitions(spark: SparkSession, path: str, column: str, values: list[int | None]) -> None:
    """Empty the given partitions of a partitioned Parquet table, leaving the others.

    The folder is registered as a temporary external table and each
    partition is overwritten with no rows by a static-partition
    ``INSERT OVERWRITE``, so Spark's own committer removes exactly those
    partition folders. The table entry is dropped afterwards; being
    external, dropping it leaves the data in place.
    """
    schema = spark.read.parquet(path).schema
    name = f"refresh_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in schema.fields if f.name != column]
    # As text, the partition column can also name the partition of nulls.
    ddl = ", ".join(f"`{f.name}` {'string' if f.name == column else f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        empty_view = f"{name}_empty"
        spark.createDataFrame([], StructType(data_cols)).createOrReplaceTempView(empty_view)
        select = ", ".join(f"`{f.name}`" for f in data_cols)
        for value in values:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {'NULL' if value is None else repr(str(value))}) "
                f"SELECT {select} FROM {empty_view}"
            )
        spark.catalog.dropTempView(empty_view)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def incremental_fact_refresh(spark: SparkSession, source_dir: str, layout: Layout) -> DataFrame:
    """Bring the stored fact up to date with the change feed, rewriting only touched months.

    The touched months (one small row per month) are found on the executors;
    the current orders are filtered to those months before they meet the
    order lines, so only the touched part of the fact is rebuilt, and a
    small filtered order side can be broadcast at runtime instead of
    shuffling the lines. A dynamic partition overwrite then replaces exactly
    those month folders and leaves every other file as it was. Running it
    again with the same feed rewrites the same months with the same rows.
    Returns rows before and after per touched month.
    """
    src = Sources(spark, source_dir)
    touched = [r["order_month"] for r in touched_months(src).collect()]
    months = spark.createDataFrame([(m,) for m in touched], "order_month int")

    listed = [m for m in touched if m is not None]

    def in_months(column: Column) -> Column:
        found = column.isin(listed) if listed else F.lit(False)
        return found | column.isNull() if None in touched else found

    def month_counts(name: str) -> DataFrame:
        stored = read_fact(spark, layout).where(in_months(F.col("order_month")))
        return stored.groupBy("order_month").agg(F.count(F.lit(1)).alias(name))

    # The counts before must be taken before the files change; they are one
    # small row per touched month.
    before = spark.createDataFrame(month_counts("rows_before").collect(), "order_month int, rows_before bigint")
    orders = apply_order_changes(src["food_orders"], src["order_changes"]).filter(in_months(month_key("order_timestamp")))
    fresh = build_fact(
        src["order_items"],
        orders,
        src["users"],
        src["products"],
        src["restaurants"],
        src["experiment_assignments"],
        src["experiment_exposures"],
        placed=placed_orders(src),
    )
    path = fact_path(spark, layout)
    earlier = set(read_fact(spark, layout).inputFiles())
    replace_partitions(fresh, path, "order_month", FACT_SORT)
    # A touched month whose orders all moved away or were deleted gets no
    # files from the dynamic overwrite; its old files are cleared explicitly.
    left = {file.split("/")[-2] for file in earlier.intersection(read_fact(spark, layout).inputFiles())}
    emptied = [m for (m, _) in before.collect() if f"order_month={NO_MONTH if m is None else m}" in left]
    if emptied:
        clear_partitions(spark, path, "order_month", emptied)
    after = month_counts("rows_after")
    keyed = months.alias("m")
    out = keyed.join(
        before.alias("b"), F.col("m.order_month").eqNullSafe(F.col("b.order_month")), "left"
    ).join(after.alias("a"), F.col("m.order_month").eqNullSafe(F.col("a.order_month")), "left")
    return out.select(
        F.col("m.order_month").alias("order_month"),
        F.coalesce(F.col("b.rows_before"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.col("a.rows_after"), F.lit(0)).cast("bigint").alias("rows_after"),
    )


def _raw_load_sql() -> str:
    parts = [
        f"SELECT '{name}' AS table_name, count(*) AS rows_read, "
        f"count(DISTINCT {spec.key}) AS rows_written FROM {name}"
        for name, spec in SOURCES.items()
    ]
    return "\nUNION ALL ".join(parts)


# Reference SQL (DuckDB) for what the storing jobs return.
RAW_LOAD_SQL = _raw_load_sql()

DIM_USERS_SQL = STG_USERS_SQL

BUILD_MARTS_SQL = f"""
WITH fct AS ({FCT_ORDER_ITEMS_SQL})
SELECT 'dim_users' AS mart, CAST(NULL AS INTEGER) AS order_month, count(DISTINCT user_id) AS row_count FROM users
UNION ALL
SELECT 'fct_order_items', order_month, count(*) FROM fct GROUP BY order_month
"""

INCREMENTAL_FACT_REFRESH_SQL = f"""
WITH fct AS ({FCT_ORDER_ITEMS_SQL}),
copy_fct AS ({COPY_FACT_SQL}),
cur AS ({CURRENT_ORDERS_SQL}),
months AS (
  SELECT DISTINCT CAST(year(order_timestamp) * 100 + month(order_timestamp) AS INTEGER) AS m
  FROM (SELECT order_id, order_timestamp FROM food_orders UNION ALL SELECT order_id, order_timestamp FROM cur)
  WHERE order_id IN (SELECT order_id FROM order_changes)
)
SELECT m AS order_month,
       (SELECT count(*) FROM copy_fct WHERE order_month IS NOT DISTINCT FROM m) AS rows_before,
       (SELECT count(*) FROM fct WHERE order_month IS NOT DISTINCT FROM m) AS rows_after
FROM months
"""


def build_copy_fact(spark: SparkSession, source_dir: str, layout: Layout) -> DataFrame:
    """Store the fact of the orders copy alone (no change feed applied)."""
    return store_fact(spark, fct_order_items(Sources(spark, source_dir), with_changes=False), layout)
