"""Jobs without reference SQL run on the odd-rows tables (nulls, repeats) with their columns."""

import pytest

from ordersight import jobs

COLUMNS = {
    "experiment_significance": [
        "control_users", "treatment_users", "control_rate", "treatment_rate",
        "revenue_lift", "z_score", "p_value",
    ],
    "revenue_welch_test": [
        "control_n", "treatment_n", "control_mean", "treatment_mean", "t_stat", "df", "p_value",
    ],
    "lift_confidence_interval": ["lift", "se", "ci_low", "ci_high"],
    "bootstrap_lift_interval": ["lift", "replicates", "se", "ci_low", "ci_high"],
    "cuped_adjusted_effect": [
        "variant", "users", "mean_y", "mean_y_adj", "var_y", "var_y_adj", "theta",
    ],
    "sample_ratio_mismatch": ["experiment_name", "variants", "users", "chi_square", "p_value", "srm_flag"],
    "frequent_itemsets": ["items", "item_count", "orders", "support"],
    "association_rules": ["antecedent", "consequent", "support", "confidence", "lift"],
    "approx_daily_active_customers": ["order_date", "approx_customers"],
    "approx_order_value_quantiles": ["order_month", "orders", "p50", "p90", "p99"],
    "approx_top_products": ["product_id", "approx_lines"],
    "approx_exposure_reach": ["experiment_name", "exposure_date", "views", "approx_viewers"],
    "user_segments_kmeans": ["user_id", "recency_days", "frequency", "monetary", "segment"],
    "carousel_recommendations": ["user_id", "rank", "product_id", "score"],
    "multi_item_propensity": ["order_id", "split", "label", "probability"],
    "uplift_model": ["user_id", "orders", "p_treatment", "p_control", "uplift"],
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_runs_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert df.columns == COLUMNS[name]
    rows = df.collect()
    assert len(rows) > 0


def test_srm_flags_every_experiment_once(spark, odd_dir):
    rows = jobs.sample_ratio_mismatch(spark, odd_dir).collect()
    names = [r.experiment_name for r in rows]
    assert len(names) == len(set(names))
    assert all(r.srm_flag in (True, False) for r in rows)
