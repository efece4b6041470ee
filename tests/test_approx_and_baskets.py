"""Approximate metrics within their error bounds; basket mining against brute force."""

import itertools
import math
from collections import Counter

import pytest

from ordersight import jobs
from ordersight.plans import baskets, marts

from .oracle import data_dir, run_sql


@pytest.fixture(scope="module")
def sf01():
    return data_dir("sf0.01")


def test_daily_active_customers_within_three_percent(spark, sf01):
    exact = run_sql(
        sf01,
        marts.with_fact(
            "SELECT CAST(order_timestamp AS DATE) AS d, count(DISTINCT user_id) AS n FROM fct "
            "WHERE status = 'completed' AND order_timestamp IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"
        ),
    )
    want = {r.d.date(): r.n for r in exact.itertuples()}
    got = {r.order_date: r.approx_customers for r in jobs.approx_daily_active_customers(spark, sf01).collect()}
    assert set(got) == set(want)
    assert all(abs(got[d] - want[d]) <= 0.03 * want[d] for d in want)


def test_order_value_quantiles_within_rank_band(spark, sf01):
    values = run_sql(
        sf01,
        marts.with_fact(
            "SELECT order_month, order_id, CAST(sum(item_revenue) AS DOUBLE) AS v FROM fct "
            "WHERE status = 'completed' AND order_month IS NOT NULL GROUP BY 1, 2 HAVING sum(item_revenue) IS NOT NULL"
        ),
    )
    by_month = {m: sorted(g["v"]) for m, g in values.groupby("order_month")}
    for r in jobs.approx_order_value_quantiles(spark, sf01).collect():
        vals = by_month[r.order_month]
        assert r.orders == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            rank = sum(1 for x in vals if x <= v) / len(vals)
            lower = sum(1 for x in vals if x < v) / len(vals)
            assert lower <= q + 0.01 and rank >= q - 0.01


def test_heavy_hitters(spark, sf01):
    exact = run_sql(
        sf01,
        marts.with_fact(
            "SELECT product_id, count(*) AS n FROM fct WHERE status = 'completed' AND product_id IS NOT NULL GROUP BY 1"
        ),
    )
    total = exact["n"].sum()
    counts = dict(zip(exact["product_id"], exact["n"]))
    got = {r.product_id: r.approx_lines for r in jobs.approx_top_products(spark, sf01).collect()}
    assert {p for p, n in counts.items() if n > 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.009 * total for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.001 * total for p in got)


def _apriori(item_sets, min_count):
    freq = {}
    level = {frozenset([i]): c for i, c in Counter(i for b in item_sets for i in b).items() if c >= min_count}
    k = 1
    while level:
        freq.update(level)
        k += 1
        counts = Counter()
        for b in item_sets:
            for comb in itertools.combinations(sorted(i for i in b if frozenset([i]) in freq), k):
                s = frozenset(comb)
                if all(s - {x} in freq for x in s):
                    counts[s] += 1
        level = {s: c for s, c in counts.items() if c >= min_count}
    return freq


def test_itemsets_and_rules_match_brute_force(spark):
    # Made-up baskets: a frequent triple, pairs, a repeated product line and
    # an order whose only line has no product.
    lines = []
    order = 0
    for pattern, times in (([1, 2, 3], 30), ([1, 2], 25), ([2, 4], 20), ([5], 15), ([1, 1, 6], 10), ([None], 3)):
        for _ in range(times):
            order += 1
            for p in pattern:
                lines.append((order, p, "completed"))
    fact = spark.createDataFrame(lines, "order_id bigint, product_id bigint, status string")
    sets = {frozenset(r["items"]): r for r in baskets.frequent_itemsets(fact, 0.1).collect()}
    item_sets = [frozenset(p for p in pattern if p is not None) for pattern, times in
                 (([1, 2, 3], 30), ([1, 2], 25), ([2, 4], 20), ([5], 15), ([1, 1, 6], 10), ([None], 3))
                 for _ in range(times)]
    nonempty = [b for b in item_sets if b]
    n = len(nonempty)
    want = _apriori(nonempty, math.ceil(0.1 * n))
    assert set(sets) == set(want)
    assert all(sets[s]["orders"] == c and sets[s]["support"] == pytest.approx(c / n) for s, c in want.items())
    rules = {(frozenset(r["antecedent"]), r["consequent"]): r for r in baskets.association_rules(fact, 0.1, 0.2).collect()}
    expected = {}
    for s, c in want.items():
        for x in s if len(s) > 1 else ():
            conf = c / want[s - {x}]
            if conf >= 0.2:
                expected[(s - {x}, x)] = (c / n, conf, conf / (want[frozenset([x])] / n))
    assert set(rules) == set(expected)
    for k, (sup, conf, lift) in expected.items():
        assert rules[k]["support"] == pytest.approx(sup)
        assert rules[k]["confidence"] == pytest.approx(conf)
        assert rules[k]["lift"] == pytest.approx(lift)


def test_plans_prune_and_stay_in_the_jvm(spark, sample_dir):
    top = jobs.top_products(spark, sample_dir)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    for name in ("daily_revenue", "treatment_effect", "cohort_retention", "experiment_readout"):
        text = getattr(jobs, name)(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_window_read_prunes_months(spark, sample_dir):
    from ordersight.plans import stored
    from ordersight.sources.tables import new_output_dir

    layout = stored.Layout(new_output_dir(spark, "window-test"))
    stored.store_fact(spark, jobs.fct_order_items(spark, sample_dir), layout)
    df = stored.daily_revenue_window(spark, layout, "2026-05-15", "2026-07-14")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan
    assert "order_month#" in plan and "202605" in plan and "202607" in plan
