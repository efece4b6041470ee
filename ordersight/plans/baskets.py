"""Market-basket analysis of completed orders: itemsets, rules and pair affinity.

Frequent product sets are mined with Spark MLlib's parallel FP-growth, which
ships each basket's conditional prefixes to item groups and grows a
compressed FP-tree per group. No step enumerates every pair of products in a
basket, so a large basket or a very common product does not blow up the
intermediate data the way a pairwise self-join would.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .metrics import COMPLETED


def baskets(fact: DataFrame, status: str = COMPLETED) -> DataFrame:
    """One row per completed order: its distinct non-null products, sorted (may be empty)."""
    return (
        fact.filter(F.col("status") == F.lit(status))
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    )


def _mine(basket_rows: DataFrame, min_count: int, n_baskets: int) -> DataFrame:
    """Itemsets contained in at least ``min_count`` baskets: items (sorted) and orders."""
    if n_baskets == 0:
        return basket_rows.sparkSession.createDataFrame([], "items array<bigint>, orders bigint")
    # FP-growth keeps sets with freq >= ceil(minSupport * n); half a basket of
    # slack keeps float rounding from moving that cut, and the filter after it
    # applies the exact integer threshold.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n_baskets).fit(basket_rows)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.col("freq").alias("orders")
    ).filter(F.col("orders") >= F.lit(min_count))


def frequent_itemsets(fact: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Product sets bought together in at least ``min_support`` of non-empty baskets."""
    nonempty = baskets(fact).filter(F.size("items") > 0).select("items").cache()
    n = nonempty.count()
    min_count = max(1, math.ceil(min_support * n))
    sets = _mine(nonempty, min_count, n)
    return sets.select(
        "items",
        F.size("items").alias("item_count"),
        "orders",
        (F.col("orders") / F.lit(float(max(n, 1)))).alias("support"),
    )


def association_rules(
    fact: DataFrame, min_support: float = 0.005, min_confidence: float = 0.2
) -> DataFrame:
    """Rules 'baskets with these products also take that product' from the frequent sets.

    For every frequent set S of two or more products and each c in S, the
    rule S minus c -> c is kept when orders(S) / orders(S minus c) reaches
    ``min_confidence``. Every subset of a frequent set is frequent, so both
    lookups are joins against the (small) frequent-set table.
    """
    sets = frequent_itemsets(fact, min_support)
    n_col = F.col("orders") / F.col("support")
    rules = (
        sets.filter(F.col("item_count") >= 2)
        .select("items", "orders", n_col.alias("n"), F.explode("items").alias("consequent"))
        .withColumn("antecedent", F.array_sort(F.array_except("items", F.array("consequent"))))
    )
    ante = sets.select(F.col("items").alias("antecedent"), F.col("orders").alias("ante_orders"))
    single = sets.filter(F.col("item_count") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("orders").alias("cons_orders")
    )
    joined = rules.join(ante, "antecedent").join(single, "consequent")
    confidence = F.col("orders") / F.col("ante_orders")
    return (
        joined.withColumn("confidence", confidence)
        .filter(F.col("confidence") >= F.lit(min_confidence))
        .select(
            "antecedent",
            "consequent",
            (F.col("orders") / F.col("n")).alias("support"),
            "confidence",
            (F.col("confidence") / (F.col("cons_orders") / F.col("n"))).alias("lift"),
        )
    )


def product_pair_affinity(fact: DataFrame, min_pair_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_pair_orders`` completed orders.

    Support, confidence and lift are relative to all completed orders (N),
    empty baskets included.
    """
    all_baskets = baskets(fact).cache()
    n = all_baskets.count()
    nonempty = all_baskets.filter(F.size("items") > 0).select("items")
    sets = _mine(nonempty, min_pair_orders, nonempty.count())
    singles = sets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("product"), F.col("orders").alias("with_product")
    )
    pairs = sets.filter(F.size("items") == 2).select(
        F.col("items")[0].alias("product_a"),
        F.col("items")[1].alias("product_b"),
        F.col("orders").alias("pair_orders"),
    )
    nn = F.lit(float(max(n, 1)))
    a = singles.select(F.col("product").alias("product_a"), F.col("with_product").alias("n_a"))
    b = singles.select(F.col("product").alias("product_b"), F.col("with_product").alias("n_b"))
    return (
        pairs.join(a, "product_a")
        .join(b, "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            (F.col("pair_orders") / nn).alias("support"),
            (F.col("pair_orders") / F.col("n_a")).alias("confidence_a_b"),
            (F.col("pair_orders") / F.col("n_b")).alias("confidence_b_a"),
            ((F.col("pair_orders") / nn) / ((F.col("n_a") / nn) * (F.col("n_b") / nn))).alias(
                "lift"
            ),
        )
    )


# Reference SQL (DuckDB) for pair affinity over the fact CTE ``fct``: a
# brute-force pairwise self-join, fine for a check on sample data.
PRODUCT_PAIR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM fct WHERE status = 'completed' AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM fct WHERE status = 'completed'),
s AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.product_a, p.product_b, p.pair_orders, p.pair_orders / n.n AS support,
       p.pair_orders / sa.c AS confidence_a_b, p.pair_orders / sb.c AS confidence_b_a,
       (p.pair_orders / n.n) / ((sa.c / n.n) * (sb.c / n.n)) AS lift
FROM p, n, s sa, s sb WHERE sa.product_id = p.product_a AND sb.product_id = p.product_b
"""
