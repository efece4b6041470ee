"""Data checks: declared constraints, order totals against their lines, orphan lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import distinct_by_key
from ..sources.schemas import LINE_MONEY, SOURCES
from ..sources.tables import Sources
from .changes import CURRENT_ORDERS_SQL
from .staging import line_revenue


def _row(table: str, constraint: str, violations: F.Column) -> list[F.Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(constraint).alias("constraint_name"),
        violations.cast("bigint").alias("violations"),
    ]


def check_constraints(src: Sources) -> DataFrame:
    """Violations of the keys, foreign keys and not-null rule the source database declares.

    Counts are over rows as stored, repeats included: a primary key counts
    rows beyond the distinct non-null keys; a foreign key counts rows whose
    non-null value has no parent (an anti join, where the parent side is a
    distinct key set).
    """
    parts: list[DataFrame] = []
    for name, spec in SOURCES.items():
        df = src[name]
        parts.append(
            df.agg(
                *_row(
                    name, f"pk_{name}", F.count(F.lit(1)) - F.count_distinct(F.col(spec.key))
                )
            )
        )
        for column, parent, parent_key in spec.foreign_keys:
            parent_keys = (
                src[parent].select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull()).distinct()
            )
            # Rows are counted per key first (map-side combined), so a key
            # holding a large share of the rows is one row in the anti join.
            per_key = (
                df.select(column)
                .filter(F.col(column).isNotNull())
                .groupBy(column)
                .agg(F.count(F.lit(1)).alias("__rows"))
            )
            orphans = per_key.join(parent_keys, column, "left_anti")
            parts.append(
                orphans.agg(
                    *_row(name, f"fk_{name}_{column}", F.coalesce(F.sum("__rows"), F.lit(0)))
                )
            )
        for column in spec.not_null:
            parts.append(
                df.agg(*_row(name, f"nn_{name}_{column}", F.count_if(F.col(column).isNull())))
            )
    return reduce(DataFrame.unionByName, parts)


def order_totals(items: DataFrame) -> DataFrame:
    """Basket size (lines) and total (sum of quantity x price) recomputed from the lines."""
    return (
        distinct_by_key(items, ["item_id"])
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("basket_size"),
            F.sum(line_revenue()).cast(LINE_MONEY).alias("total"),
        )
    )


def order_total_reconciliation(current_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Current orders whose stored basket size or total disagrees with their lines (null-safe)."""
    totals = order_totals(items).select(
        "order_id", F.col("basket_size").alias("line_count"), F.col("total").alias("line_total")
    )
    joined = current_orders.select(
        "order_id",
        F.col("basket_size").alias("stored_basket_size"),
        F.col("total").alias("stored_total"),
    ).join(totals, "order_id", "left")
    checked = joined.select(
        "order_id",
        "stored_basket_size",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        "stored_total",
        "line_total",
    ).withColumns(
        {
            "basket_matches": F.col("stored_basket_size").eqNullSafe(F.col("line_count")),
            "total_matches": F.col("stored_total").eqNullSafe(F.col("line_total")),
        }
    )
    return checked.filter(~(F.col("basket_matches") & F.col("total_matches")))


def quarantine_orphan_items(
    items: DataFrame, current_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Order lines pointing to no current order (``no_order``) or no known product (``no_product``)."""
    order_ids = current_orders.select("order_id", F.lit(True).alias("__has_order"))
    product_ids = products.select("product_id", F.lit(True).alias("__has_product")).dropDuplicates(
        ["product_id"]
    )
    lines = distinct_by_key(items, ["item_id"])
    flagged = lines.join(order_ids, "order_id", "left").join(product_ids, "product_id", "left")
    reason = (
        F.when(F.col("__has_order").isNull(), F.lit("no_order"))
        .when(F.col("__has_product").isNull(), F.lit("no_product"))
    )
    return flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "item_id", "order_id", "product_id", "quantity", "price", "reason"
    )


# Reference SQL (DuckDB).
ORDER_TOTAL_RECONCILIATION_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
t AS (SELECT order_id, count(*) AS n, CAST(sum(quantity * price) AS DECIMAL(18,2)) AS s
      FROM (SELECT DISTINCT * FROM order_items) WHERE order_id IS NOT NULL GROUP BY order_id),
j AS (SELECT o.order_id, o.basket_size AS stored_basket_size, coalesce(t.n, 0) AS line_count,
             o.total AS stored_total, t.s AS line_total
      FROM cur o LEFT JOIN t ON o.order_id = t.order_id)
SELECT *, stored_basket_size IS NOT DISTINCT FROM line_count AS basket_matches,
       stored_total IS NOT DISTINCT FROM line_total AS total_matches
FROM j
WHERE NOT (stored_basket_size IS NOT DISTINCT FROM line_count AND stored_total IS NOT DISTINCT FROM line_total)
"""

QUARANTINE_ORPHAN_ITEMS_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
i AS (SELECT DISTINCT * FROM order_items),
r AS (SELECT i.*, CASE
        WHEN i.order_id IS NULL OR i.order_id NOT IN (SELECT order_id FROM cur) THEN 'no_order'
        WHEN i.product_id IS NULL OR i.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'no_product'
      END AS reason FROM i)
SELECT item_id, order_id, product_id, quantity, price, reason FROM r WHERE reason IS NOT NULL
"""

ORDER_TOTALS_SQL = """
SELECT order_id, count(*) AS basket_size, CAST(sum(quantity * price) AS DECIMAL(18,2)) AS total
FROM (SELECT DISTINCT * FROM order_items) WHERE order_id IS NOT NULL GROUP BY order_id
"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'users' AS table_name, 'pk_users' AS constraint_name, count(*) - count(DISTINCT user_id) AS violations FROM users
UNION ALL SELECT 'restaurants', 'pk_restaurants', count(*) - count(DISTINCT restaurant_id) FROM restaurants
UNION ALL SELECT 'products', 'pk_products', count(*) - count(DISTINCT product_id) FROM products
UNION ALL SELECT 'food_orders', 'pk_food_orders', count(*) - count(DISTINCT order_id) FROM food_orders
UNION ALL SELECT 'order_items', 'pk_order_items', count(*) - count(DISTINCT item_id) FROM order_items
UNION ALL SELECT 'order_changes', 'pk_order_changes', count(*) - count(DISTINCT change_id) FROM order_changes
UNION ALL SELECT 'experiment_assignments', 'pk_experiment_assignments', count(*) - count(DISTINCT assignment_id) FROM experiment_assignments
UNION ALL SELECT 'experiment_exposures', 'pk_experiment_exposures', count(*) - count(DISTINCT exposure_id) FROM experiment_exposures
UNION ALL SELECT 'products', 'fk_products_restaurant_id', count(*) FROM products WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants WHERE restaurant_id IS NOT NULL)
UNION ALL SELECT 'food_orders', 'fk_food_orders_user_id', count(*) FROM food_orders WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'food_orders', 'fk_food_orders_restaurant_id', count(*) FROM food_orders WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants WHERE restaurant_id IS NOT NULL)
UNION ALL SELECT 'order_items', 'fk_order_items_order_id', count(*) FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM food_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'order_items', 'fk_order_items_product_id', count(*) FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'experiment_assignments', 'fk_experiment_assignments_user_id', count(*) FROM experiment_assignments WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'experiment_exposures', 'fk_experiment_exposures_user_id', count(*) FROM experiment_exposures WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'users', 'nn_users_signup_date', count(*) FROM users WHERE signup_date IS NULL
"""
