"""Every job with reference SQL gives the same rows as DuckDB over the same tables.

Run over the small sample and over the odd-rows sample, which carries nulls,
repeated rows and repeated keys in every table.
"""

import pytest

from ordersight import jobs
from ordersight.streaming import sql as stream_sql
from ordersight.plans import (
    assignments,
    baskets,
    changes,
    customers,
    experiments,
    marts,
    metrics,
    quality,
    reports,
    staging,
    stored,
)

from .oracle import assert_same, data_dir, run_sql

f = marts.with_fact

CASES = {
    "raw_load": stored.RAW_LOAD_SQL,
    "stg_users": staging.STG_USERS_SQL,
    "stg_orders": staging.STG_ORDERS_SQL,
    "stg_order_items": staging.STG_ORDER_ITEMS_SQL,
    "dim_users": stored.DIM_USERS_SQL,
    "city_alias_report": staging.CITY_ALIAS_REPORT_SQL,
    "apply_order_changes": changes.APPLY_ORDER_CHANGES_SQL,
    "order_status_transitions": changes.ORDER_STATUS_TRANSITIONS_SQL,
    "fulfillment_time": changes.FULFILLMENT_TIME_SQL,
    "fct_order_items": marts.FCT_ORDER_ITEMS_SQL,
    "build_marts": stored.BUILD_MARTS_SQL,
    "incremental_fact_refresh": stored.INCREMENTAL_FACT_REFRESH_SQL,
    "daily_revenue": f(metrics.DAILY_REVENUE_SQL),
    "daily_revenue_window": f(metrics.DAILY_REVENUE_WINDOW_SQL),
    "top_products": f(metrics.TOP_PRODUCTS_SQL),
    "cross_sell_rate": f(metrics.CROSS_SELL_RATE_SQL),
    "user_summary": f(metrics.USER_SUMMARY_SQL),
    "monthly_revenue": f(metrics.MONTHLY_REVENUE_SQL),
    "revenue_by_city_month": f(metrics.REVENUE_BY_CITY_MONTH_SQL),
    "revenue_by_category": f(metrics.REVENUE_BY_CATEGORY_SQL),
    "platform_status_mix": f(metrics.PLATFORM_STATUS_MIX_SQL),
    "channel_performance": f(metrics.CHANNEL_PERFORMANCE_SQL),
    "restaurant_leaderboard": f(metrics.RESTAURANT_LEADERBOARD_SQL),
    "top_products_monthly": f(metrics.TOP_PRODUCTS_MONTHLY_SQL),
    "status_rates_daily": f(metrics.STATUS_RATES_DAILY_SQL),
    "hourly_order_heatmap": f(metrics.HOURLY_ORDER_HEATMAP_SQL),
    "basket_size_distribution": f(metrics.BASKET_SIZE_DISTRIBUTION_SQL),
    "order_value_percentiles": f(metrics.ORDER_VALUE_PERCENTILES_SQL),
    "addon_attach_rate": f(metrics.ADDON_ATTACH_RATE_SQL),
    "first_assignment_per_user": assignments.FIRST_ASSIGNMENT_PER_USER_SQL,
    "first_exposure_per_user": assignments.FIRST_EXPOSURE_PER_USER_SQL,
    "conflicting_assignments": assignments.CONFLICTING_ASSIGNMENTS_SQL,
    "assign_variants": assignments.ASSIGN_VARIANTS_SQL,
    "attribute_exposure": assignments.ATTRIBUTE_EXPOSURE_SQL,
    "assignment_split": f(experiments.ASSIGNMENT_SPLIT_SQL),
    "assignment_split_by_assignments": experiments.ASSIGNMENT_SPLIT_BY_ASSIGNMENTS_SQL,
    "exposure_rate": f(experiments.EXPOSURE_RATE_SQL),
    "order_summary": f(experiments.ORDER_SUMMARY_SQL),
    "user_metrics": f(experiments.USER_METRICS_SQL),
    "treatment_effect": f(experiments.TREATMENT_EFFECT_SQL),
    "treatment_effect_by_segment": f(experiments.TREATMENT_EFFECT_BY_SEGMENT_SQL),
    "experiment_readout": f(experiments.EXPERIMENT_READOUT_SQL),
    "experiment_overlap": experiments.EXPERIMENT_OVERLAP_SQL,
    "guardrail_metrics": f(experiments.GUARDRAIL_METRICS_SQL),
    "intent_to_treat_effect": f(experiments.INTENT_TO_TREAT_EFFECT_SQL),
    "novelty_effect_weekly": f(experiments.NOVELTY_EFFECT_WEEKLY_SQL),
    "time_to_exposure": experiments.TIME_TO_EXPOSURE_SQL,
    "cohort_retention": f(customers.COHORT_RETENTION_SQL),
    "repeat_purchase_rate": f(customers.REPEAT_PURCHASE_RATE_SQL),
    "time_to_first_order": f(customers.TIME_TO_FIRST_ORDER_SQL),
    "reorder_interval": f(customers.REORDER_INTERVAL_SQL),
    "user_rfm": f(customers.USER_RFM_SQL),
    "new_vs_returning_daily": f(customers.NEW_VS_RETURNING_DAILY_SQL),
    "check_constraints": quality.CHECK_CONSTRAINTS_SQL,
    "quarantine_orphan_items": quality.QUARANTINE_ORPHAN_ITEMS_SQL,
    "order_totals": quality.ORDER_TOTALS_SQL,
    "order_total_reconciliation": quality.ORDER_TOTAL_RECONCILIATION_SQL,
    "product_pair_affinity": f(baskets.PRODUCT_PAIR_AFFINITY_SQL),
    "stream_order_changes_upsert": stream_sql.STREAM_ORDER_CHANGES_UPSERT_SQL,
    "stream_exposure_dedup": stream_sql.STREAM_EXPOSURE_DEDUP_SQL,
    "stream_daily_revenue": stream_sql.STREAM_DAILY_REVENUE_SQL,
    "stream_exposure_counts_hourly": stream_sql.STREAM_EXPOSURE_COUNTS_HOURLY_SQL,
    "stream_status_counts": stream_sql.STREAM_STATUS_COUNTS_SQL,
    "experiment_funnel_daily": f(experiments.EXPERIMENT_FUNNEL_DAILY_SQL),
    "addon_revenue_share": f(metrics.ADDON_REVENUE_SHARE_SQL),
    "sequential_test_monitoring": f(experiments.SEQUENTIAL_TEST_MONITORING_SQL),
    "restaurant_cross_sell_effect": f(experiments.RESTAURANT_CROSS_SELL_EFFECT_SQL),
    "publish_reports": f(reports.PUBLISH_REPORTS_SQL),
    "order_history": changes.ORDER_HISTORY_SQL,
    "revenue_restatement": changes.REVENUE_RESTATEMENT_SQL,
    "active_customers_rolling": customers.ACTIVE_CUSTOMERS_ROLLING_SQL,
    "aa_test_calibration": f(experiments.AA_TEST_CALIBRATION_SQL),
    "city_alias_suggestions": staging.CITY_ALIAS_SUGGESTIONS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    source_dir = data_dir(folder)
    result = getattr(jobs, name)(spark, source_dir)
    assert_same(result, run_sql(source_dir, CASES[name]))
