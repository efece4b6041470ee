"""Streaming jobs resume from their checkpoint and converge to the batch answer."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordersight.plans.changes import apply_order_changes
from ordersight.sources.tables import Sources
from ordersight.streaming.exposures import stream_exposure_dedup
from ordersight.streaming.orders import stream_order_changes_upsert
from ordersight.streaming.state_log import read_latest
from ordersight.plans.assignments import first_exposure_per_user


def _split(df, folder, parts, key):
    """Write the table as ``parts`` files, one per slice of ``key``, in arrival order."""
    bounds = df.agg(F.min(key), F.max(key)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        piece = df.filter((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        path = f"{folder}/part{i}"
        piece.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_order_stream_restart_matches_batch(spark, odd_dir):
    src = Sources(spark, odd_dir)
    feed_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = _split(src["order_changes"], f"{feed_dir}/staged", 3, "change_id")
    # The job first sees only the first slice, is stopped, then restarted
    # from its checkpoint once the later slices have arrived.
    glob = f"{feed_dir}/staged/part[0]/*.parquet"
    stream_order_changes_upsert(spark, src["food_orders"], glob, out_dir)
    glob_all = f"{feed_dir}/staged/part*/*.parquet"
    result = stream_order_changes_upsert(spark, src["food_orders"], glob_all, out_dir)
    expected = apply_order_changes(src["food_orders"], src["order_changes"])
    assert _rows(result) == _rows(expected.select(*result.columns))
    assert len(parts) == 3


def _split_interleaved(df, folder, parts, key):
    """Write every row into one of ``parts`` files by ``key`` modulo ``parts``.

    Arriving file by file, later files carry lower keys than earlier ones,
    so changes reach the stream out of order.
    """
    for i in range(parts):
        df.filter(F.col(key) % parts == parts - 1 - i).coalesce(1).write.parquet(f"{folder}/part{i}")


def test_delta_stream_restart_with_late_rows_matches_batch(spark, odd_dir):
    from ordersight.streaming import order_deltas

    src = Sources(spark, odd_dir)
    feed_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_interleaved(src["order_changes"], f"{feed_dir}/staged", 3, "change_id")
    copy = src["food_orders"]
    order_deltas.stream_status_counts(spark, copy, f"{feed_dir}/staged/part[0]/*.parquet", out_dir)
    order_deltas.stream_status_counts(spark, copy, f"{feed_dir}/staged/part[01]/*.parquet", out_dir)
    counts = order_deltas.stream_status_counts(spark, copy, f"{feed_dir}/staged/part*/*.parquet", out_dir)
    daily = order_deltas.stream_daily_revenue(spark, copy, f"{feed_dir}/staged/part*/*.parquet", out_dir)
    current = apply_order_changes(copy, src["order_changes"])
    want_counts = current.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    assert _rows(counts) == _rows(want_counts.select(*counts.columns))
    want_daily = (
        current.filter((F.col("status") == "completed") & F.col("order_timestamp").isNotNull())
        .groupBy(F.to_date("order_timestamp").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("completed_orders"),
            F.sum("total").cast("decimal(18,2)").alias("order_revenue"),
        )
    )
    assert _rows(daily) == _rows(want_daily)


@pytest.mark.parametrize("figures", ["stream_daily_revenue", "stream_status_counts"])
def test_order_figures_keep_their_state_inside_spark(spark, odd_dir, monkeypatch, figures):
    from ordersight.streaming import order_deltas

    plans, run = [], order_deltas.run_to_log

    def noting(stream, *args):
        plans.append(stream._jdf.queryExecution().logical().toString())
        run(stream, *args)

    monkeypatch.setattr(order_deltas, "run_to_log", noting)
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = f"{odd_dir}/order_change[s].parquet"
    assert getattr(order_deltas, figures)(spark, Sources(spark, odd_dir)["food_orders"], feed, out_dir).count()
    # A Python call per order took most of the time.
    assert len(plans) == 1 and "Pandas" not in plans[0]


def test_exposure_stream_restart_matches_batch(spark, odd_dir):
    src = Sources(spark, odd_dir)
    feed_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split(src["experiment_exposures"], f"{feed_dir}/staged", 2, "exposure_id")
    stream_exposure_dedup(spark, f"{feed_dir}/staged/part[0]/*.parquet", out_dir)
    result = stream_exposure_dedup(spark, f"{feed_dir}/staged/part*/*.parquet", out_dir)
    expected = first_exposure_per_user(src["experiment_exposures"])
    assert _rows(result) == _rows(expected.select(*result.columns))


def test_an_unreadable_log_is_an_error_and_a_missing_one_is_empty(spark, tmp_path):
    schema = StructType([StructField("k", LongType())])
    assert read_latest(spark, str(tmp_path / "none"), ["k"], schema).count() == 0
    broken = tmp_path / "log" / "batch_id=0"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_latest(spark, str(tmp_path / "log"), ["k"], schema).collect()
