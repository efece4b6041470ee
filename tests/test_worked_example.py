"""Eleven made-up order lines with every answer worked out by hand.

Covers an orphan line, an order without lines, an exposure id of 0, an
exposure at exactly the order time, repeated exposures, a product repeated on
two lines, a user in both exposure cells, and half-to-even rounding.
"""

import pytest

from ordersight import jobs
from ordersight.plans import experiments as exp

from .builders import money, ts, write_sources

USERS = [
    (1, ts("2024-01-01 00:00"), " Cairo", "organic"),
    (2, ts("2024-01-01 00:00"), "North  Sinai", "referral"),
    (3, ts("2024-01-02 00:00"), "GIIZA", "paid_search"),
    (4, ts("2024-01-02 00:00"), None, "organic"),
    (5, ts("2024-01-03 00:00"), "North Sinai", "facebook_ads"),
    (6, ts("2024-01-03 00:00"), "Alex", "discount_code"),
]
RESTAURANTS = [(1, "Grill One", "Cairo", "Burgers"), (2, "Oven Two", "Giza", "Pizza")]
PRODUCTS = [
    (1, 1, "Fries", money("4.00")),
    (2, 1, "Burger", money("9.75")),
    (3, 2, "Pizza", money("12.50")),
    (4, 2, "Salad", money("6.00")),
]
ORDERS = [
    (1, 1, 1, ts("2024-01-31 10:00"), "completed", money("4.00"), "ios", 1),
    (2, 1, 1, ts("2024-02-01 12:00"), "completed", money("17.75"), "ios", 2),
    (3, 2, 2, ts("2024-02-01 13:00"), "completed", money("12.50"), "web", 1),
    (4, 2, 2, ts("2024-02-02 13:00"), "completed", money("12.00"), "web", 2),
    (5, 3, 2, ts("2024-02-02 14:00"), "completed", money("24.50"), "android", 2),
    (6, 4, 1, ts("2024-02-02 15:00"), "cancelled", money("9.75"), "ios", 1),
    (7, 5, 1, ts("2024-02-03 09:00"), "completed", money("5.00"), "web", 1),
    (8, 3, 2, ts("2024-02-03 10:00"), "refunded", money("0.00"), "android", 0),
]
ITEMS = [
    (1, 1, 1, 1, money("4.00")),
    (2, 2, 1, 2, money("4.00")),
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
ASSIGNMENTS = [
    (1, 1, "xsell_reco_v1", "treatment", ts("2024-01-06 00:00")),
    (2, 2, "xsell_reco_v1", "control", ts("2024-01-06 00:00")),
    (3, 3, "xsell_reco_v1", "treatment", ts("2024-01-06 00:00")),
    (4, 4, "xsell_reco_v1", "control", ts("2024-01-06 00:00")),
    (5, 5, "other_exp", "treatment", ts("2024-01-06 00:00")),
    (6, 6, "xsell_reco_v1", "control", ts("2024-01-06 00:00")),
]
EXPOSURES = [
    (0, 1, "xsell_reco_v1", ts("2024-02-01 12:00")),
    (1, 1, "xsell_reco_v1", ts("2024-02-02 09:00")),
    (2, 2, "xsell_reco_v1", ts("2024-01-07 00:00")),
    (3, 3, "other_exp", ts("2024-01-07 00:00")),
]


@pytest.fixture(scope="module")
def example(spark):
    return write_sources(
        spark,
        {
            "users": USERS,
            "restaurants": RESTAURANTS,
            "products": PRODUCTS,
            "food_orders": ORDERS,
            "order_items": ITEMS,
            "experiment_assignments": ASSIGNMENTS,
            "experiment_exposures": EXPOSURES,
        },
    )


def _money(v):
    return None if v is None else float(v)


def test_cities(spark, example):
    got = [r.clean_city for r in jobs.stg_users(spark, example).orderBy("user_id").collect()]
    assert got == ["Cairo", "North Sinai", "Giza", "Unknown", "Unknown", "Alexandria"]


def test_fact(spark, example):
    rows = {r.item_id: r for r in jobs.fct_order_items(spark, example).collect()}
    assert sorted(rows) == list(range(1, 11))
    assert sorted(i for i, r in rows.items() if r.is_exp_exposed == 1) == [2, 3, 4, 5, 6]
    assert rows[10].product_name is None and rows[10].exp_variant is None
    months = {}
    for r in rows.values():
        months[r.order_month] = months.get(r.order_month, 0) + 1
    assert months == {202401: 1, 202402: 9}


def test_order_totals(spark, example):
    got = {r.order_id: (r.basket_size, _money(r.total)) for r in jobs.order_totals(spark, example).collect()}
    assert got == {
        1: (1, 4.0),
        2: (2, 17.75),
        3: (1, 12.5),
        4: (2, 12.0),
        5: (2, 24.5),
        6: (1, 9.75),
        7: (1, 5.0),
        99: (1, 4.0),
    }


def test_constraints(spark, example):
    got = {r.constraint_name: r.violations for r in jobs.check_constraints(spark, example).collect()}
    assert got.pop("fk_order_items_order_id") == 1
    assert got.pop("fk_order_items_product_id") == 1
    assert set(got.values()) == {0}


def test_product_metrics(spark, example):
    daily = [tuple(r) for r in jobs.daily_revenue(spark, example).orderBy("order_date").collect()]
    assert [(str(d), n, t, a) for d, n, t, a in daily] == [
        ("2024-01-31", 1, 4.0, 4.0),
        ("2024-02-01", 2, 30.25, 15.12),
        ("2024-02-02", 2, 36.5, 18.25),
        ("2024-02-03", 1, 5.0, 5.0),
    ]
    top = [tuple(r) for r in jobs.top_products(spark, example).collect()]
    assert top == [(3, "Pizza", 25.0), (4, "Salad", 24.0), (1, "Fries", 12.0), (2, "Burger", 9.75), (99, None, 5.0)]
    assert jobs.cross_sell_rate(spark, example).first().cross_sell_rate_pct == 33.33
    users = sorted(tuple(r) for r in jobs.user_summary(spark, example).collect())
    assert users == [(1, 2, 2), (2, 2, 2), (3, 1, 2), (5, 1, 1)]


def test_experiment_readouts(spark, example):
    split = sorted(tuple(r) for r in jobs.assignment_split(spark, example).collect())
    assert split == [("control", 2, 0.5), ("treatment", 2, 0.5)]
    by_assignments = sorted(
        (r.variant, r.assigned_users, r.assignment_share)
        for r in jobs.assignment_split_by_assignments(spark, example).collect()
        if r.experiment_name == "xsell_reco_v1"
    )
    assert by_assignments == [("control", 3, 0.6), ("treatment", 2, 0.4)]
    rate = sorted(tuple(r) for r in jobs.exposure_rate(spark, example).collect())
    assert rate == [("control", 2, 1, 50.0), ("treatment", 2, 1, 50.0)]
    effect = sorted(tuple(r) for r in jobs.treatment_effect(spark, example).collect())
    assert effect == [
        ("control", 1, 1, 2.0, 50.0, 24.5),
        ("treatment", 0, 2, 1.0, 50.0, 14.25),
        ("treatment", 1, 1, 1.0, 100.0, 17.75),
    ]


def test_significance(spark, example):
    users = exp.user_metrics(exp.order_summary(jobs.fct_order_items(spark, example)))
    r = exp.experiment_significance(users).first()
    assert (r.control_rate, r.treatment_rate) == (0.5, 1.0)
    assert r.z_score == pytest.approx(0.8165, abs=1e-4)
    assert r.p_value == pytest.approx(0.4142, abs=1e-4)
    assert r.revenue_lift == pytest.approx(-0.2755, abs=1e-4)
