"""Sources: partitioned JDBC extraction and reading exports by column name."""

import tempfile

from pyspark.sql import functions as F

from ordersight.session import PARTITIONS, TASK_INPUT
from ordersight.sources.schemas import SOURCES
from ordersight.sources.tables import Sources, conform_schema, extract_jdbc, new_output_dir, replace_table

from .builders import ts, write_sources


def test_jdbc_extract_by_key_ranges(spark, sample_dir):
    # An embedded, in-process Derby database stands in for the operational one.
    db = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ops"
    url = f"jdbc:derby:{db};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    users = Sources(spark, sample_dir)["users"]
    users.write.jdbc(url, "users", mode="overwrite", properties=props)
    bounds = users.agg(F.min("user_id"), F.max("user_id")).first()
    got = extract_jdbc(spark, url, "users", bounds[0], bounds[1], 4, props)
    assert got.rdd.getNumPartitions() == 4
    assert got.schema == SOURCES["users"].schema
    key = ["user_id", "signup_date", "city", "acquisition_channel"]
    assert sorted(map(tuple, got.select(*key).collect()), key=str) == sorted(
        map(tuple, users.select(*key).collect()), key=str
    )


def test_columns_are_matched_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A reordered export with an extra column and without acquisition_channel.
    spark.createDataFrame(
        [("Giza", 7, "x")], "city string, user_id bigint, extra string"
    ).write.parquet(f"{folder}/users.parquet")
    row = Sources(spark, folder)["users"].first()
    assert row.asDict() == {
        "user_id": 7,
        "signup_date": None,
        "city": "Giza",
        "acquisition_channel": None,
    }


def test_conform_schema_casts_and_fills(spark):
    df = spark.createDataFrame([("5", "Cairo")], "user_id string, city string")
    out = conform_schema(df, SOURCES["users"].schema)
    assert out.schema == SOURCES["users"].schema
    assert out.first().user_id == 5


def test_reading_sources_bounds_the_input_of_a_task(spark, odd_dir):
    session = spark.newSession()
    Sources(session, odd_dir)
    assert session.conf.get(TASK_INPUT) == "16m"
    session.conf.set(TASK_INPUT, "32m")
    Sources(session, odd_dir)
    assert session.conf.get(TASK_INPUT) == "32m"


def test_larger_tables_are_dealt_to_more_partitions(spark, monkeypatch):
    folder = write_sources(spark, {"users": [(1, ts("2026-01-01"), "Cairo", "organic")]})
    session = spark.newSession()
    Sources(session, folder)["users"]
    assert session.conf.get(PARTITIONS, None) is None
    monkeypatch.setattr("ordersight.session.PARTITION_INPUT", 10)
    users = Sources(session, folder)["users"]
    wanted = int(session.conf.get(PARTITIONS))
    assert wanted > int(session.conf.get("spark.sql.shuffle.partitions"))
    assert users.repartition("user_id").rdd.getNumPartitions() <= wanted
    session.conf.set(PARTITIONS, str(2 * wanted))
    Sources(session, folder)["users"]
    assert session.conf.get(PARTITIONS) == str(2 * wanted)


def test_a_stored_table_is_not_shuffled_by_its_partitions(spark):
    path = new_output_dir(spark, "by-month")
    rows = spark.range(0, 40, numPartitions=2).selectExpr("id", "id % 2 as month")
    replace_table(rows, path, "month", ["id"])
    stored = spark.read.parquet(path)
    # Both tasks write a file of their own into both months.
    assert len(stored.inputFiles()) == 4 and stored.count() == 40
