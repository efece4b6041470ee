"""Statistical readouts checked against direct computations on rows the test builds."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest

from ordersight.functions.distributions import chi_square_upper, student_t_two_sided
from ordersight.plans import experiments as exp

USER_SCHEMA = (
    "user_id bigint, exp_variant string, is_exp_exposed int, completed_orders bigint, "
    "multi_item_orders bigint, total_spend decimal(18,2)"
)


def test_tail_functions_match_known_values():
    assert chi_square_upper(4.0, 1.0) == pytest.approx(0.0455002639, abs=1e-9)
    assert chi_square_upper(10.0, 4.0) == pytest.approx(0.0404276819, abs=1e-9)
    assert student_t_two_sided(2.0, 10.0) == pytest.approx(0.0733880347, abs=1e-9)
    assert student_t_two_sided(-1.5, 3.5) == pytest.approx(
        student_t_two_sided(1.5, 3.5), abs=1e-15
    )


def _arm_rows(start, n, variant, orders, multi, spend=None):
    rows = []
    for i in range(n):
        o = orders - (n - 1) if i == 0 else 1
        m = multi if i == 0 else 0
        rows.append((start + i, variant, 1, o, m, spend))
    return rows


def test_significance_reproduces_published_z(spark):
    rows = _arm_rows(0, 822, "control", 10000, 3538) + _arm_rows(10_000, 853, "treatment", 10000, 8001)
    (r,) = exp.experiment_significance(spark.createDataFrame(rows, USER_SCHEMA)).collect()
    assert r.control_users == 822 and r.treatment_users == 853
    assert r.z_score == pytest.approx(18.507, abs=5e-4)
    assert r.p_value < 1e-6


@pytest.mark.parametrize("treated, multi", [(0, 3), (5, 0), (5, 10)])
def test_significance_null_without_a_comparison(spark, treated, multi):
    """One arm is empty, or none or all of the orders have several lines."""
    rows = _arm_rows(0, 5, "control", 10, multi)
    if treated:
        rows += _arm_rows(10, treated, "treatment", 10, multi)
    (r,) = exp.experiment_significance(spark.createDataFrame(rows, USER_SCHEMA)).collect()
    assert (r.control_users, r.treatment_users) == (5, treated)
    assert r[2:] == (None,) * 5


@pytest.fixture(scope="module")
def spend_rows(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        variant = "treatment" if i % 2 else "control"
        exposed = 1 if i % 3 else 0
        base = 60 if variant == "control" else 75
        spend = round(max(0.0, rng.gauss(base, 25)), 2)
        rows.append((i, variant, exposed, 1 + i % 4, i % 2, spend))
    # An exposed user with no spend is left out of the samples.
    rows.append((999, "control", 1, 1, 0, None))
    return spark.createDataFrame(
        [(a, b, c, d, e, None if f is None else Decimal(str(f))) for a, b, c, d, e, f in rows],
        USER_SCHEMA,
    ), rows


def _samples(rows):
    c = np.array([float(r[5]) for r in rows if r[1] == "control" and r[2] == 1 and r[5] is not None])
    t = np.array([float(r[5]) for r in rows if r[1] == "treatment" and r[2] == 1 and r[5] is not None])
    return c, t


def test_welch(spend_rows):
    df, rows = spend_rows
    c, t = _samples(rows)
    (r,) = exp.revenue_welch_test(df).collect()
    vc, vt = c.var(ddof=1), t.var(ddof=1)
    se2 = vt / len(t) + vc / len(c)
    t_stat = (t.mean() - c.mean()) / math.sqrt(se2)
    dof = se2**2 / ((vt / len(t)) ** 2 / (len(t) - 1) + (vc / len(c)) ** 2 / (len(c) - 1))
    assert (r.control_n, r.treatment_n) == (len(c), len(t))
    assert r.t_stat == pytest.approx(t_stat, rel=1e-9)
    assert r.df == pytest.approx(dof, rel=1e-9)
    assert r.p_value == pytest.approx(student_t_two_sided(t_stat, dof), abs=1e-9)


def test_lift_interval(spend_rows):
    df, rows = spend_rows
    c, t = _samples(rows)
    (r,) = exp.lift_confidence_interval(df).collect()
    rel = t.mean() / c.mean()
    se = rel * math.sqrt(
        t.var(ddof=1) / (len(t) * t.mean() ** 2) + c.var(ddof=1) / (len(c) * c.mean() ** 2)
    )
    assert r.lift == pytest.approx(rel - 1, rel=1e-9)
    assert r.se == pytest.approx(se, rel=1e-9)
    assert r.ci_low == pytest.approx(rel - 1 - 1.959963984540054 * se, rel=1e-9)


def test_bootstrap_interval_brackets_the_lift(spend_rows):
    df, rows = spend_rows
    c, t = _samples(rows)
    (r,) = exp.bootstrap_lift_interval(df, replicates=200).collect()
    assert r.replicates == 200
    assert r.lift == pytest.approx(t.mean() / c.mean() - 1, rel=1e-9)
    assert r.ci_low < r.lift < r.ci_high
    # Repeatable: the weights are a function of (seed, user, replicate).
    (again,) = exp.bootstrap_lift_interval(df, replicates=200).collect()
    assert again == r


def test_sequential_p_value_only_falls(spark):
    from ordersight import jobs

    from .oracle import data_dir

    rows = jobs.sequential_test_monitoring(spark, data_dir("sf0.01")).orderBy("day").collect()
    ps = [r.always_valid_p for r in rows]
    assert all(0.0 <= p <= 1.0 for p in ps)
    assert all(b <= a for a, b in zip(ps, ps[1:]))
    assert all(r.significant == (r.always_valid_p < 0.05) for r in rows)
    orders = [r.control_orders + r.treatment_orders for r in rows]
    assert orders == sorted(orders)


def test_sample_ratio_mismatch(spark):
    rows = []
    for i in range(100):
        rows.append((i, i, "even", "a" if i < 50 else "b", None))
    for i in range(100):
        rows.append((1000 + i, i, "skewed", "a" if i < 60 else "b", None))
    for i in range(10):
        rows.append((2000 + i, i, "single", "a", None))
    df = spark.createDataFrame(
        rows,
        "assignment_id bigint, user_id bigint, experiment_name string, variant string, assigned_at timestamp_ntz",
    )
    got = {r.experiment_name: r for r in exp.sample_ratio_mismatch(df).collect()}
    assert got["even"].chi_square == 0 and got["even"].p_value == pytest.approx(1.0)
    assert got["skewed"].chi_square == pytest.approx(4.0)
    assert got["skewed"].p_value == pytest.approx(0.0455002639, abs=1e-8)
    assert got["skewed"].srm_flag is False
    assert got["single"].p_value is None and got["single"].srm_flag is False
