"""Generic operators against their plain counterparts on rows the test builds."""

import math
import random

from pyspark.sql import functions as F

from ordersight.operators.dedup import distinct_given_repeated, earliest_first, pick_per_key
from ordersight.operators.percentiles import nearest_ranks
from ordersight.operators.skew import join_salting_hot_keys, top_keys
from ordersight.operators.upsert import apply_changes


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_salted_join_equals_plain_join(spark):
    # One key holds most rows; NULL keys and keys missing on the right are included.
    big = spark.createDataFrame(
        [(i, 1 if i % 4 else (None if i % 8 == 0 else i % 5)) for i in range(400)],
        "order_id bigint, user_id bigint",
    )
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "user_id bigint, label string")
    hot = top_keys(big.select("user_id"), "user_id", n=2)
    salted = join_salting_hot_keys(big, small, "user_id", hot, spread_by=["order_id"], buckets=8)
    plain = big.join(small, "user_id", "left")
    assert _rows(salted.select(*plain.columns)) == _rows(plain)
    keys = [r.user_id for r in hot.collect()]
    assert len(keys) == 2 and keys[0] == 1 and None not in keys


def test_salted_join_is_removed_when_unused(spark):
    big = spark.createDataFrame([(i, i % 3) for i in range(30)], "order_id bigint, user_id bigint")
    small = spark.createDataFrame([(0, "a"), (1, "b")], "user_id bigint, label string")
    hot = top_keys(big.select("user_id"), "user_id")
    joined = join_salting_hot_keys(big, small, "user_id", hot, spread_by=["order_id"])
    plan = joined.select("order_id").groupBy().count()._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_pick_per_key_prefers_earliest_then_lowest_id(spark):
    rows = [
        (1, 10, "2026-01-02 00:00:00", "x"),
        (1, 11, "2026-01-01 00:00:00", "y"),
        (1, 9, None, "z"),
        (2, 5, None, "p"),
        (2, 4, None, "q"),
    ]
    df = spark.createDataFrame(rows, "k bigint, id bigint, t string, v string").withColumn(
        "t", F.col("t").cast("timestamp_ntz")
    )
    got = pick_per_key(
        df, ["k"], rank=[*earliest_first(F.col("t")), -F.col("id")], columns=["id", "v"], count_as="n"
    )
    assert _rows(got) == [(1, 11, "y", 3), (2, 4, "q", 2)]


def test_apply_changes_newest_wins_and_deletes(spark):
    current = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, v string")
    changes = spark.createDataFrame(
        [(1, 7, False, "a7"), (1, 5, False, "a5"), (2, 3, True, None), (4, 1, False, "d"), (4, 1, False, "d")],
        "k bigint, seq bigint, del boolean, v string",
    )
    out = apply_changes(current, changes, ["k"], F.col("seq"), F.col("del"), ["k", "v"])
    assert _rows(out) == [(1, "a7"), (3, "c"), (4, "d")]
    again = apply_changes(out, changes, ["k"], F.col("seq"), F.col("del"), ["k", "v"])
    assert _rows(again) == _rows(out)


def test_nearest_ranks_equal_sorting(spark):
    r = random.Random(5)
    groups = {"even": [r.uniform(-40, 400) for _ in range(300)], None: [r.choice([-1.5, 0.25, 3.0]) for _ in range(41)], "one": [7.125]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("even", None), ("empty", None)]
    counts = spark.createDataFrame(rows, "g string, v double").groupBy("g", "v").agg(F.count("*").alias("n"))
    shares = {"low": 0.0, "mid": 0.5, "high": 0.9, "top": 1.0}
    got = {x.g: x for x in nearest_ranks(counts, ["g"], "v", shares, [24, 0.5]).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        for name, q in shares.items():
            assert got[g][name] == sorted(values)[max(1, math.ceil(q * len(values))) - 1]


def test_only_repeated_keys_are_shuffled(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "c"), (3, "d")], "id long, name string")
    repeated = spark.createDataFrame([(2,), (None,)], "repeated long")
    found = distinct_given_repeated(rows, "id", repeated)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "a"), (2, "b"), (3, "d"), (None, "c")]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 2
