"""Runnable jobs: each takes a Spark session and a source folder and returns a DataFrame.

A source folder holds one Parquet export per operational table
(``users.parquet``, ``food_orders.parquet`` ...). Jobs that store tables keep
them in one folder per source folder under the session's shared
``spark.checkpoint.dir`` (see ``layout_of``) and return what they read back.
Metric jobs answer from the stored fact as long as the sources are those that it
was made from; otherwise one job is one Spark plan from the scans to the answer.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from .plans import assignments as asg
from .plans import baskets
from .plans import changes as chg
from .plans import customers as cust
from .plans import experiments as exp
from .plans import marts, metrics, quality, staging, stored
from .plans import approx, demand, models, reports
from .sources.tables import Sources, source_path, storage_root
from .sources.versions import resumable_place
from .streaming import exposures as stream_exposures
from .streaming import order_deltas
from .streaming import orders as stream_orders
from .streaming.state_log import stream_glob


def layout_of(spark: SparkSession, source_dir: str) -> stored.Layout:
    """The folder that holds everything stored from one source folder."""
    code = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return stored.Layout(f"{storage_root(spark)}/orders-{code}")


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored.current_fact(spark, source_dir, layout_of(spark, source_dir))


def _stored_fact(spark: SparkSession, source_dir: str) -> stored.Layout:
    """Where the fact of the present sources is stored, now if it was not yet."""
    layout = layout_of(spark, source_dir)
    stored.ensure_fact(spark, source_dir, layout)
    return layout


def _stream_place(spark: SparkSession, source_dir: str, name: str, feed: str, *base: str) -> str:
    path = f"{layout_of(spark, source_dir).root}/streams/{name}"
    return resumable_place(spark, path, [source_path(source_dir, t) for t in base], source_path(source_dir, feed))


# Staging and the change feed


def stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_users(Sources(spark, source_dir)["users"])


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_orders(Sources(spark, source_dir)["food_orders"])


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_order_items(Sources(spark, source_dir)["order_items"])


def city_alias_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.city_alias_report(Sources(spark, source_dir)["users"])


def apply_order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the merged orders to their own table and returns it as read back."""
    src = Sources(spark, source_dir)
    merged = chg.apply_order_changes(src["food_orders"], src["order_changes"])
    return stored.store_mart(merged, layout_of(spark, source_dir), "current_orders", sort_within=["order_id"])


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored.store_order_history(spark, source_dir, layout_of(spark, source_dir))


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return chg.revenue_restatement(src["food_orders"], src["order_changes"])


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return chg.order_status_transitions(src["food_orders"], src["order_changes"])


def fulfillment_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return chg.fulfillment_time(Sources(spark, source_dir)["order_changes"])


def active_customers_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.active_customers_rolling(marts.current_orders(Sources(spark, source_dir)))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return demand.demand_forecast(src["food_orders"], marts.current_orders(src))


def city_alias_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.city_alias_suggestions(Sources(spark, source_dir)["users"])


# Experiment units


def first_assignment_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return asg.first_assignment_per_user(Sources(spark, source_dir)["experiment_assignments"])


def first_exposure_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return asg.first_exposure_per_user(Sources(spark, source_dir)["experiment_exposures"])


def conflicting_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    return asg.conflicting_assignments(Sources(spark, source_dir)["experiment_assignments"])


def assign_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return asg.assign_variants(Sources(spark, source_dir)["users"])


def attribute_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return asg.attribute_exposure(
        marts.current_orders(src), src["experiment_assignments"], src["experiment_exposures"]
    )


# The wide fact and product metrics


def fct_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the fact, in place of the earlier one, and returns it as read back."""
    record = stored.sources_record(spark, source_dir)
    fact = marts.fct_order_items(Sources(spark, source_dir))
    return stored.store_fact(spark, fact, layout_of(spark, source_dir), record)


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.publish_reports(spark, source_dir, layout_of(spark, source_dir))


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.daily_revenue(_fact(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.top_products(_fact(spark, source_dir))


def cross_sell_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.cross_sell_rate(_fact(spark, source_dir))


def user_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.user_summary(_fact(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.monthly_revenue(stored.read_fact(spark, _stored_fact(spark, source_dir)))


def revenue_by_city_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.revenue_by_city_month(_fact(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.revenue_by_category(_fact(spark, source_dir))


def platform_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.platform_status_mix(_fact(spark, source_dir))


def channel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.channel_performance(_fact(spark, source_dir))


def restaurant_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return metrics.restaurant_leaderboard(_fact(spark, source_dir), src["restaurants"])


def top_products_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.top_products_monthly(_fact(spark, source_dir))


def status_rates_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.status_rates_daily(_fact(spark, source_dir))


def hourly_order_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.hourly_order_heatmap(_fact(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.basket_size_distribution(_fact(spark, source_dir))


def order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.order_value_percentiles(_fact(spark, source_dir))


def addon_attach_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return metrics.addon_attach_rate(
        _fact(spark, source_dir), src["products"], src["restaurants"]
    )


def addon_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return metrics.addon_revenue_share(
        _fact(spark, source_dir), src["products"], src["restaurants"]
    )


# Experiment readouts


def restaurant_cross_sell_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.restaurant_cross_sell_effect(_fact(spark, source_dir))


def sequential_test_monitoring(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.sequential_test_monitoring(_fact(spark, source_dir))


def experiment_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return exp.experiment_funnel_daily(
        _fact(spark, source_dir), src["experiment_assignments"], src["experiment_exposures"]
    )


def _users(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.user_metrics(exp.order_summary(_fact(spark, source_dir)))


def assignment_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.assignment_split(_fact(spark, source_dir))


def assignment_split_by_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.assignment_split_by_assignments(Sources(spark, source_dir)["experiment_assignments"])


def exposure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.exposure_rate(_fact(spark, source_dir))


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.order_summary(_fact(spark, source_dir))


def user_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _users(spark, source_dir)


def treatment_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.treatment_effect(_users(spark, source_dir))


def treatment_effect_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.treatment_effect_by_segment(_fact(spark, source_dir))


def experiment_significance(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.experiment_significance(_users(spark, source_dir))


def aa_test_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.aa_test_calibration(_users(spark, source_dir))


def revenue_welch_test(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.revenue_welch_test(_users(spark, source_dir))


def lift_confidence_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.lift_confidence_interval(_users(spark, source_dir))


def bootstrap_lift_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.bootstrap_lift_interval(_users(spark, source_dir))


def guardrail_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.guardrail_metrics(_fact(spark, source_dir))


def novelty_effect_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.novelty_effect_weekly(_fact(spark, source_dir))


def experiment_readout(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return exp.experiment_readout(
        _fact(spark, source_dir), src["experiment_assignments"], src["experiment_exposures"]
    )


def intent_to_treat_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return exp.intent_to_treat_effect(_fact(spark, source_dir), src["experiment_assignments"])


def cuped_adjusted_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return exp.cuped_adjusted_effect(_fact(spark, source_dir), src["experiment_assignments"])


def sample_ratio_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.sample_ratio_mismatch(Sources(spark, source_dir)["experiment_assignments"])


def experiment_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return exp.experiment_overlap(Sources(spark, source_dir)["experiment_assignments"])


def time_to_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return exp.time_to_exposure(src["experiment_assignments"], src["experiment_exposures"])


# Customers


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return cust.cohort_retention(_fact(spark, source_dir), src["users"])


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.repeat_purchase_rate(_fact(spark, source_dir))


def time_to_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return cust.time_to_first_order(_fact(spark, source_dir), src["users"])


def reorder_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.reorder_interval(_fact(spark, source_dir))


def user_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.user_rfm(_fact(spark, source_dir))


def new_vs_returning_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.new_vs_returning_daily(_fact(spark, source_dir))


# Baskets


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(_fact(spark, source_dir))


def association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.association_rules(_fact(spark, source_dir))


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.product_pair_affinity(_fact(spark, source_dir))


# Models


def user_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.user_segments_kmeans(_fact(spark, source_dir))


def carousel_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.carousel_recommendations(_fact(spark, source_dir))


def multi_item_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.multi_item_propensity(_fact(spark, source_dir))


def uplift_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.uplift_model(_fact(spark, source_dir))


# Approximate metrics


def approx_daily_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_daily_active_customers(_fact(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_fact(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_products(_fact(spark, source_dir))


def approx_exposure_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_exposure_reach(Sources(spark, source_dir)["experiment_exposures"])


# Streaming


def stream_order_changes_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_orders.stream_order_changes_upsert(
        spark,
        Sources(spark, source_dir)["food_orders"],
        stream_glob(source_dir, "order_changes"),
        _stream_place(spark, source_dir, "stream_order_changes_upsert", "order_changes", "food_orders"),
    )


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_deltas.stream_daily_revenue(
        spark,
        Sources(spark, source_dir)["food_orders"],
        stream_glob(source_dir, "order_changes"),
        _stream_place(spark, source_dir, "stream_daily_revenue", "order_changes", "food_orders"),
    )


def stream_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_deltas.stream_status_counts(
        spark,
        Sources(spark, source_dir)["food_orders"],
        stream_glob(source_dir, "order_changes"),
        _stream_place(spark, source_dir, "stream_status_counts", "order_changes", "food_orders"),
    )


def stream_exposure_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_exposures.stream_exposure_dedup(
        spark,
        stream_glob(source_dir, "experiment_exposures"),
        _stream_place(spark, source_dir, "stream_exposure_dedup", "experiment_exposures"),
    )


def stream_exposure_counts_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_exposures.stream_exposure_counts_hourly(
        spark,
        stream_glob(source_dir, "experiment_exposures"),
        _stream_place(spark, source_dir, "stream_exposure_counts_hourly", "experiment_exposures"),
    )


# Data checks


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_constraints(Sources(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_totals(Sources(spark, source_dir)["order_items"])


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.order_total_reconciliation(marts.current_orders(src), src["order_items"])


def quarantine_orphan_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the quarantined lines to their own table and returns it as read back."""
    src = Sources(spark, source_dir)
    orphans = quality.quarantine_orphan_items(src["order_items"], marts.current_orders(src), src["products"])
    return stored.store_mart(orphans, layout_of(spark, source_dir), "orphan_items")


# Stored tables


def raw_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored.raw_load(spark, source_dir, layout_of(spark, source_dir))


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored.store_dim_users(spark, Sources(spark, source_dir)["users"], layout_of(spark, source_dir))


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored.build_marts(spark, source_dir, layout_of(spark, source_dir))


def daily_revenue_window(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = _stored_fact(spark, source_dir)
    return stored.daily_revenue_window(spark, layout, "2026-05-15", "2026-07-14")


def incremental_fact_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes a fact of the orders copy alone, kept apart from the fact that the metrics read."""
    layout = stored.Layout(f"{layout_of(spark, source_dir).root}/refreshed")
    stored.build_copy_fact(spark, source_dir, layout)
    return stored.incremental_fact_refresh(spark, source_dir, layout)
