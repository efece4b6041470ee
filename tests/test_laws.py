"""Invariants that tie jobs together, checked on the odd-rows sample."""

import pytest
from pyspark.sql import functions as F

from ordersight import jobs
from ordersight.plans.changes import apply_order_changes
from ordersight.sources.tables import Sources


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, v) for v in t))


def test_readout_matches_treatment_effect_for_cross_sell(spark, odd_dir):
    readout = jobs.experiment_readout(spark, odd_dir).filter(
        F.col("experiment_name") == "xsell_reco_v1"
    ).drop("experiment_name")
    assert _rows(readout) == _rows(jobs.treatment_effect(spark, odd_dir))


def test_segment_sizes_add_up(spark, odd_dir):
    by_city = (
        jobs.treatment_effect_by_segment(spark, odd_dir)
        .groupBy("exp_variant", "is_exp_exposed")
        .agg(F.sum("sample_size").alias("n"))
    )
    whole = jobs.treatment_effect(spark, odd_dir).select("exp_variant", "is_exp_exposed", "sample_size")
    assert _rows(by_city) == _rows(whole)


def test_new_customers_add_up_to_customers(spark, odd_dir):
    new = jobs.new_vs_returning_daily(spark, odd_dir).agg(F.sum("new_customers")).first()[0]
    users = jobs.user_rfm(spark, odd_dir).count()
    assert new == users


def test_daily_revenue_adds_up(spark, odd_dir):
    days = jobs.daily_revenue(spark, odd_dir).agg(F.sum("total_revenue")).first()[0]
    exact = (
        jobs.fct_order_items(spark, odd_dir)
        .filter((F.col("status") == "completed") & F.col("order_timestamp").isNotNull())
        .agg(F.sum("item_revenue"))
        .first()[0]
    )
    assert days == pytest.approx(float(exact), abs=0.01)


def test_shares_within_platform_add_to_100(spark, odd_dir):
    sums = jobs.platform_status_mix(spark, odd_dir).groupBy("platform").agg(F.sum("share_pct").alias("s"))
    assert all(abs(r.s - 100) < 0.05 for r in sums.collect())


def test_alias_report_adds_up_to_staged_users(spark, odd_dir):
    report = jobs.city_alias_report(spark, odd_dir).groupBy("clean_city").agg(F.sum("users").alias("n"))
    staged = jobs.stg_users(spark, odd_dir).groupBy("clean_city").agg(F.count(F.lit(1)).alias("n"))
    assert _rows(report) == _rows(staged)


def test_applying_the_feed_twice_changes_nothing(spark, odd_dir):
    src = Sources(spark, odd_dir)
    once = apply_order_changes(src["food_orders"], src["order_changes"])
    twice = apply_order_changes(once, src["order_changes"])
    assert _rows(once) == _rows(twice)


def test_status_counts_add_up_to_current_orders(spark, odd_dir):
    total = jobs.stream_status_counts(spark, odd_dir).agg(F.sum("orders")).first()[0]
    assert total == jobs.apply_order_changes(spark, odd_dir).count()


def test_raw_load_is_idempotent_and_counts_keys(spark, odd_dir):
    first = _rows(jobs.raw_load(spark, odd_dir))
    assert first == _rows(jobs.raw_load(spark, odd_dir))
    src = Sources(spark, odd_dir)
    for name, rows_read, rows_written in first:
        assert rows_read == src[name].count()
        assert rows_written <= rows_read


def test_incremental_refresh_equals_full_rebuild(spark, odd_dir):
    from ordersight.plans import stored
    from ordersight.sources.tables import new_output_dir

    layout = stored.Layout(new_output_dir(spark, "refresh-test"))
    stored.build_copy_fact(spark, odd_dir, layout)
    first = _rows(stored.incremental_fact_refresh(spark, odd_dir, layout))
    refreshed = _rows(stored.read_fact(spark, layout).select(*jobs.fct_order_items(spark, odd_dir).columns))
    assert refreshed == _rows(jobs.fct_order_items(spark, odd_dir))
    again = _rows(stored.incremental_fact_refresh(spark, odd_dir, layout))
    assert [(m, a) for m, _, a in again] == [(m, a) for m, _, a in first]
    assert all(b == a for _, b, a in again)
