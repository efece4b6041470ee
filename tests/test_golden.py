"""Hand-built rows with answers worked out by hand, covering the edge cases."""

import pytest

from ordersight import jobs

from .builders import money, ts, write_sources

# Made-up users, orders and experiment rows for the test.
USERS = [
    (1, ts("2026-01-01 00:00"), " Cairo", "organic"),
    (1, ts("2026-01-01 00:00"), " Cairo", "organic"),
    (2, ts("2026-01-01 00:00"), "North  Sinai", "referral"),
    (3, ts("2026-01-02 00:00"), "GIIZA", "paid_search"),
    (4, ts("2026-01-02 00:00"), None, "organic"),
    (5, ts("2026-01-03 00:00"), "North Sinai", "facebook_ads"),
    (6, ts("2026-01-03 00:00"), "Alex", "discount_code"),
    (7, ts("2026-01-03 00:00"), "CAİRO", None),
    (8, ts("2026-01-03 00:00"), "\tCairo", "organic"),
    (9, ts("2026-01-03 00:00"), "Cairo ", "organic"),
    (10, ts("2026-01-03 00:00"), "", "organic"),
]
RESTAURANTS = [(1, "Grill One", "Cairo", "Burgers"), (2, "Oven Two", "Giza", "Pizza")]
PRODUCTS = [
    (1, 1, "Fries", money("4.00")),
    (2, 1, "Burger", money("9.75")),
    (3, 2, "Pizza", money("12.50")),
    (4, 2, "Salad", money("6.00")),
]
ORDERS = [
    (1, 1, 1, ts("2026-01-31 10:00"), "completed", money("4.00"), "ios", 1),
    (2, 1, 1, ts("2026-02-01 12:00"), "completed", money("17.75"), "ios", 2),
    (2, 1, 1, ts("2026-02-01 12:00"), "completed", money("17.75"), "ios", 2),
    (3, 2, 2, ts("2026-02-01 13:00"), "completed", money("12.50"), "web", 1),
    (4, 2, 2, ts("2026-02-02 13:00"), "placed", money("12.00"), "web", 2),
    (5, 3, 2, ts("2026-02-02 14:00"), "completed", money("24.50"), "android", 2),
    (6, 4, 1, ts("2026-02-02 15:00"), "completed", money("9.75"), "ios", 1),
    (7, 5, 1, ts("2026-02-03 09:00"), "completed", money("5.00"), "web", 1),
]
ITEMS = [
    (1, 1, 1, 1, money("4.00")),
    (2, 2, 1, 2, money("4.00")),
    (3, 2, 2, 1, money("9.75")),
    (3, 2, 2, 1, money("9.75")),
    (4, 3, 3, 1, money("12.50")),
    (5, 4, 4, 1, money("6.00")),
    (6, 4, 4, 1, money("6.00")),
    (7, 5, 3, 1, money("12.50")),
    (8, 5, 4, 2, money("6.00")),
    (9, 6, 2, 1, money("9.75")),
    (10, 7, 99, 1, money("5.00")),
    (11, 99, 1, 1, money("4.00")),
]
# Changes: order 4 is completed (id 20) and a late, older cancel (id 19)
# arrives after it; order 6 is deleted; order 8 is created by the feed.
CHANGES = [
    (20, "update", ts("2026-02-02 14:00"), 4, 2, 2, ts("2026-02-02 13:00"), "completed", money("12.00"), "web", 2),
    (19, "update", ts("2026-02-02 13:30"), 4, 2, 2, ts("2026-02-02 13:00"), "cancelled", money("12.00"), "web", 2),
    (21, "delete", ts("2026-02-03 00:00"), 6, None, None, None, None, None, None, None),
    (22, "insert", ts("2026-02-04 10:00"), 8, 3, 2, ts("2026-02-04 10:00"), "placed", money("0.00"), "android", 0),
    (22, "insert", ts("2026-02-04 10:00"), 8, 3, 2, ts("2026-02-04 10:00"), "placed", money("0.00"), "android", 0),
]
ASSIGNMENTS = [
    (1, 1, "xsell_reco_v1", "treatment", ts("2026-01-06 00:00")),
    (2, 2, "xsell_reco_v1", "control", ts("2026-01-06 00:00")),
    (3, 3, "xsell_reco_v1", "treatment", ts("2026-01-06 00:00")),
    (4, 4, "xsell_reco_v1", "control", ts("2026-01-06 00:00")),
    (5, 5, "other_exp", "treatment", ts("2026-01-06 00:00")),
    (6, 2, "xsell_reco_v1", "treatment", ts("2026-01-07 00:00")),
    (7, 3, "xsell_reco_v1", "control", None),
]
EXPOSURES = [
    (0, 1, "xsell_reco_v1", ts("2026-02-01 12:00")),
    (1, 1, "xsell_reco_v1", ts("2026-02-02 09:00")),
    (2, 2, "xsell_reco_v1", ts("2026-01-07 00:00")),
    (3, 2, "xsell_reco_v1", ts("2026-01-07 00:00")),
    (4, 3, "other_exp", ts("2026-01-07 00:00")),
    (5, 3, "xsell_reco_v1", None),
]


@pytest.fixture(scope="module")
def golden(spark):
    return write_sources(
        spark,
        {
            "users": USERS,
            "restaurants": RESTAURANTS,
            "products": PRODUCTS,
            "food_orders": ORDERS,
            "order_items": ITEMS,
            "order_changes": CHANGES,
            "experiment_assignments": ASSIGNMENTS,
            "experiment_exposures": EXPOSURES,
        },
    )


def test_city_rule(spark, golden):
    got = {r.user_id: r.clean_city for r in jobs.stg_users(spark, golden).collect()}
    assert got == {
        1: "Cairo",
        2: "North Sinai",
        3: "Giza",
        4: "Unknown",
        5: "Unknown",
        6: "Alexandria",
        7: "Unknown",
        8: "Unknown",
        9: "Unknown",
        10: "Unknown",
    }


def test_change_feed(spark, golden):
    got = {r.order_id: r.status for r in jobs.apply_order_changes(spark, golden).collect()}
    assert got == {
        1: "completed",
        2: "completed",
        3: "completed",
        4: "completed",
        5: "completed",
        7: "completed",
        8: "placed",
    }


def test_fact_rows_and_flags(spark, golden):
    rows = {r.item_id: r for r in jobs.fct_order_items(spark, golden).collect()}
    # Lines of deleted order 6 and orphan order 99 are gone; copies collapse.
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8, 10]
    flagged = sorted(i for i, r in rows.items() if r.is_exp_exposed == 1)
    # Exposure at exactly the order time counts; user 2's first exposure
    # precedes both of their orders; user 3's only xsell view has no time.
    assert flagged == [2, 3, 4, 5, 6]
    assert rows[2].exp_variant == "treatment"
    # User 2's earliest assignment wins over the later one in the other arm.
    assert rows[4].exp_variant == "control"
    # User 3's assignment with a time beats the one without.
    assert rows[7].exp_variant == "treatment"
    assert rows[10].product_name is None and rows[10].exp_variant is None
    assert rows[1].order_month == 202601 and rows[2].order_month == 202602


def test_daily_revenue_rounds_half_to_even(spark, golden):
    got = {str(r.order_date): r for r in jobs.daily_revenue(spark, golden).collect()}
    assert got["2026-02-01"].total_revenue == 30.25
    assert got["2026-02-01"].avg_order_value == 15.12
    assert got["2026-02-02"].completed_orders == 2


def test_cross_sell_counts_distinct_products(spark, golden):
    # Completed orders 1, 2, 3, 4, 5, 7; orders 2 and 5 have two products,
    # order 4 has one product on two lines.
    (row,) = jobs.cross_sell_rate(spark, golden).collect()
    assert row.cross_sell_rate_pct == 33.33


def test_order_totals_count_lines_not_units(spark, golden):
    got = {r.order_id: (r.basket_size, float(r.total)) for r in jobs.order_totals(spark, golden).collect()}
    assert got[2] == (2, 17.75)
    assert got[4] == (2, 12.0)
    assert got[99] == (1, 4.0)


def test_check_constraints(spark, golden):
    got = {r.constraint_name: r.violations for r in jobs.check_constraints(spark, golden).collect()}
    assert len(got) == 16
    assert got["pk_users"] == 1
    assert got["pk_food_orders"] == 1
    assert got["pk_order_items"] == 1
    assert got["fk_order_items_order_id"] == 1
    assert got["fk_order_items_product_id"] == 1
    assert got["nn_users_signup_date"] == 0


def test_quarantine_reasons(spark, golden):
    got = {r.item_id: r.reason for r in jobs.quarantine_orphan_items(spark, golden).collect()}
    assert got == {9: "no_order", 11: "no_order", 10: "no_product"}


def test_conflicting_assignments(spark, golden):
    got = {(r.experiment_name, r.user_id): (list(r.variants), r.assignments)
           for r in jobs.conflicting_assignments(spark, golden).collect()}
    assert got == {
        ("xsell_reco_v1", 2): (["control", "treatment"], 2),
        ("xsell_reco_v1", 3): (["control", "treatment"], 2),
    }


def test_refresh_removes_a_month_that_empties(spark):
    from ordersight.plans import stored
    from ordersight.sources.tables import new_output_dir

    # The feed deletes the only January order, so January must disappear.
    delete_jan = [(30, "delete", ts("2026-02-05 00:00"), 1, None, None, None, None, None, None, None)]
    folder = write_sources(
        spark,
        {
            "users": USERS,
            "restaurants": RESTAURANTS,
            "products": PRODUCTS,
            "food_orders": ORDERS,
            "order_items": ITEMS,
            "order_changes": CHANGES + delete_jan,
            "experiment_assignments": ASSIGNMENTS,
            "experiment_exposures": EXPOSURES,
        },
    )
    layout = stored.Layout(new_output_dir(spark, "refresh-golden"))
    stored.build_copy_fact(spark, folder, layout)
    got = {r.order_month: (r.rows_before, r.rows_after)
           for r in stored.incremental_fact_refresh(spark, folder, layout).collect()}
    assert got[202601] == (1, 0)
    months = {r.order_month for r in stored.read_fact(spark, layout).select("order_month").distinct().collect()}
    assert months == {202602}
    rows = sorted(r.item_id for r in stored.read_fact(spark, layout).collect())
    assert rows == sorted(r.item_id for r in jobs.fct_order_items(spark, folder).collect())


def test_refresh_moves_the_last_order_without_a_time(spark):
    from ordersight.plans import stored
    from ordersight.sources.tables import new_output_dir

    untimed = [(90, 1, 1, None, "completed", money("5.00"), "ios", 1)]
    timed = [(40, "update", ts("2026-02-06 00:00"), 90, 1, 1, ts("2026-02-05 10:00"), "completed", money("5.00"), "ios", 1)]
    folder = write_sources(
        spark,
        {
            "users": USERS,
            "food_orders": [o for o in ORDERS if o[3] is not None] + untimed,
            "order_items": [*ITEMS, (900, 90, 1, 1, money("5.00"))],
            "order_changes": timed,
        },
    )
    layout = stored.Layout(new_output_dir(spark, "refresh-untimed"))
    stored.build_copy_fact(spark, folder, layout)
    got = {r.order_month: r.rows_after for r in stored.incremental_fact_refresh(spark, folder, layout).collect()}
    assert got[None] == 0
    rows = sorted(r.item_id for r in stored.read_fact(spark, layout).collect())
    assert rows == sorted(r.item_id for r in jobs.fct_order_items(spark, folder).collect())


@pytest.mark.parametrize("empty", ["order_changes", "order_items"])
def test_marts_with_an_empty_source(spark, empty):
    tables = {"users": USERS, "food_orders": ORDERS, "order_items": ITEMS, "order_changes": CHANGES}
    folder = write_sources(spark, tables | {empty: []})
    counts = {(r.mart, r.order_month): r.row_count for r in jobs.build_marts(spark, folder).collect()}
    assert counts[("dim_users", None)] == 10
    assert (len(counts) > 1) == (empty != "order_items")


def test_rerun_of_storing_jobs_is_identical(spark, golden):
    first = sorted(jobs.build_marts(spark, golden).collect())
    second = sorted(jobs.build_marts(spark, golden).collect())
    assert first == second
    counts = {(r.mart, r.order_month): r.row_count for r in first}
    assert counts[("dim_users", None)] == 10
    assert counts[("fct_order_items", 202601)] == 1
    assert counts[("fct_order_items", 202602)] == 8
