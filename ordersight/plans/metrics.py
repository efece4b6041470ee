"""Product metrics over the wide fact.

Every metric is one or two aggregations. Distinct order counts are exact.
Money is summed as exact decimals and only then turned into a double, so the
result does not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import money_double, pct, ratio, round_half_even
from ..operators.percentiles import nearest_rank

COMPLETED = "completed"


def _completed(fact: DataFrame, status: str = COMPLETED) -> DataFrame:
    return fact.filter(F.col("status") == F.lit(status))


def daily_revenue(fact: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Per calendar day: completed orders, revenue and average order value.

    The average divides the already rounded revenue by the order count.
    Days without completed orders are absent.
    """
    return (
        _completed(fact, status)
        .filter(F.col("order_timestamp").isNotNull())
        .groupBy(F.to_date("order_timestamp").alias("order_date"))
        .agg(
            F.count_distinct("order_id").alias("completed_orders"),
            money_double(F.sum("item_revenue")).alias("total_revenue"),
        )
        .withColumn(
            "avg_order_value", round_half_even(ratio("total_revenue", "completed_orders"), 2)
        )
    )


def top_products(fact: DataFrame, n: int = 10, status: str = COMPLETED) -> DataFrame:
    """The ``n`` products with the highest completed revenue, ties by lower id.

    Grouped by id and name, so namesakes stay apart. Planned as a top-k
    (``TakeOrderedAndProject``): each task keeps only its best ``n`` rows.
    """
    return (
        _completed(fact, status)
        .groupBy("product_id", "product_name")
        .agg(F.sum("item_revenue").alias("exact"))
        .orderBy(F.col("exact").desc_nulls_last(), F.col("product_id").asc_nulls_last())
        .limit(n)
        .select("product_id", "product_name", money_double("exact").alias("total_revenue"))
    )


def cross_sell_rate(fact: DataFrame, min_products: int = 2, status: str = COMPLETED) -> DataFrame:
    """Share of completed orders holding ``min_products`` or more distinct products."""
    per_order = (
        _completed(fact, status)
        .groupBy("order_id")
        .agg(F.count_distinct("product_id").alias("products"))
    )
    return per_order.agg(
        pct(
            F.count_if(F.col("products") >= F.lit(min_products)),
            F.count(F.lit(1)),
        ).alias("cross_sell_rate_pct")
    )


def user_summary(fact: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Per user: completed orders and distinct products bought."""
    return (
        _completed(fact, status)
        .groupBy("user_id")
        .agg(
            F.count_distinct("order_id").alias("completed_orders"),
            F.count_distinct("product_id").alias("distinct_products_purchased"),
        )
    )


def monthly_revenue(fact: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Per order month: completed orders, active customers, revenue and average order value."""
    return (
        _completed(fact, status)
        .filter(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(
            F.count_distinct("order_id").alias("completed_orders"),
            F.count_distinct("user_id").alias("customers"),
            money_double(F.sum("item_revenue")).alias("total_revenue"),
        )
        .withColumn(
            "avg_order_value", round_half_even(ratio("total_revenue", "completed_orders"), 2)
        )
    )


def revenue_by_city_month(fact: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Completed revenue and customers per cleaned user city and month."""
    return (
        _completed(fact, status)
        .filter(F.col("order_month").isNotNull())
        .groupBy("user_city", "order_month")
        .agg(
            F.count_distinct("order_id").alias("completed_orders"),
            F.count_distinct("user_id").alias("customers"),
            money_double(F.sum("item_revenue")).alias("total_revenue"),
        )
    )


def revenue_by_category(fact: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Completed revenue per category of the ordered-from restaurant, with its share of all."""
    per_cat = (
        _completed(fact, status)
        .groupBy("restaurant_category")
        .agg(
            F.count_distinct("order_id").alias("completed_orders"),
            F.sum("item_revenue").alias("exact"),
        )
    )
    return per_cat.select(
        "restaurant_category",
        "completed_orders",
        money_double("exact").alias("total_revenue"),
        pct(F.col("exact"), F.sum("exact").over(Window.partitionBy())).alias("revenue_share_pct"),
    )


def platform_status_mix(fact: DataFrame) -> DataFrame:
    """Orders per platform and status, with the status's share within the platform."""
    orders = fact.select("order_id", "platform", "status").distinct()
    per_cell = orders.groupBy("platform", "status").agg(F.count(F.lit(1)).alias("orders"))
    return per_cell.select(
        "platform",
        "status",
        "orders",
        pct(F.col("orders"), F.sum("orders").over(Window.partitionBy("platform"))).alias(
            "share_pct"
        ),
    )


def channel_performance(fact: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Per acquisition channel: paying customers, completed orders and revenue per customer."""
    return (
        _completed(fact, status)
        .groupBy("acquisition_channel")
        .agg(
            F.count_distinct("user_id").alias("customers"),
            F.count_distinct("order_id").alias("completed_orders"),
            money_double(F.sum("item_revenue")).alias("total_revenue"),
        )
        .withColumn(
            "revenue_per_customer", round_half_even(ratio("total_revenue", "customers"), 2)
        )
    )


def restaurant_leaderboard(
    fact: DataFrame, restaurants: DataFrame, n: int = 5, status: str = COMPLETED
) -> DataFrame:
    """Top ``n`` restaurants by completed revenue within each restaurant city.

    The fact is first reduced to one row per restaurant; the ranking window
    then runs over restaurants, never over order lines.
    """
    per_rest = (
        _completed(fact, status)
        .groupBy("restaurant_id")
        .agg(
            F.count_distinct("order_id").alias("completed_orders"),
            F.sum("item_revenue").alias("exact"),
        )
        .join(
            restaurants.select(
                "restaurant_id", F.col("name").alias("restaurant_name"), "city"
            ),
            "restaurant_id",
            "left",
        )
    )
    w = Window.partitionBy("city").orderBy(
        F.col("exact").desc_nulls_last(), F.col("restaurant_id").asc_nulls_last()
    )
    return (
        per_rest.withColumn("rank_in_city", F.row_number().over(w))
        .filter(F.col("rank_in_city") <= n)
        .select(
            "city",
            "rank_in_city",
            "restaurant_id",
            "restaurant_name",
            "completed_orders",
            money_double("exact").alias("total_revenue"),
        )
    )


def top_products_monthly(fact: DataFrame, n: int = 3, status: str = COMPLETED) -> DataFrame:
    """The ``n`` highest-revenue products in each order month (a per-group top-k)."""
    per_prod = (
        _completed(fact, status)
        .filter(F.col("order_month").isNotNull())
        .groupBy("order_month", "product_id", "product_name")
        .agg(F.sum("item_revenue").alias("exact"))
    )
    w = Window.partitionBy("order_month").orderBy(
        F.col("exact").desc_nulls_last(), F.col("product_id").asc_nulls_last()
    )
    return (
        per_prod.withColumn("rank_in_month", F.row_number().over(w))
        .filter(F.col("rank_in_month") <= n)
        .select(
            "order_month",
            "rank_in_month",
            "product_id",
            "product_name",
            money_double("exact").alias("total_revenue"),
        )
    )


def status_rates_daily(fact: DataFrame) -> DataFrame:
    """Per day: all orders and the shares cancelled and refunded."""
    orders = (
        fact.filter(F.col("order_timestamp").isNotNull())
        .select("order_id", F.to_date("order_timestamp").alias("order_date"), "status")
        .distinct()
    )
    return orders.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("orders"),
        pct(
            F.count_distinct(F.when(F.col("status") == "cancelled", F.col("order_id"))),
            F.count_distinct("order_id"),
        ).alias("cancelled_pct"),
        pct(
            F.count_distinct(F.when(F.col("status") == "refunded", F.col("order_id"))),
            F.count_distinct("order_id"),
        ).alias("refunded_pct"),
    )


def hourly_order_heatmap(fact: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Completed orders by weekday (1 = Monday) and hour of day, naive local time."""
    return (
        _completed(fact, status)
        .filter(F.col("order_timestamp").isNotNull())
        .groupBy(
            ((F.dayofweek("order_timestamp") + F.lit(5)) % F.lit(7) + F.lit(1)).alias(
                "day_of_week"
            ),
            F.hour("order_timestamp").alias("hour_of_day"),
        )
        .agg(F.count_distinct("order_id").alias("completed_orders"))
    )


def basket_size_distribution(fact: DataFrame, status: str = COMPLETED) -> DataFrame:
    """How many completed orders have one, two, three ... lines."""
    per_order = (
        _completed(fact, status).groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    )
    per_size = per_order.groupBy("line_count").agg(F.count(F.lit(1)).alias("orders"))
    return per_size.select(
        "line_count",
        "orders",
        pct(F.col("orders"), F.sum("orders").over(Window.partitionBy())).alias("share_pct"),
    )


def completed_order_values(fact: DataFrame, status: str = COMPLETED) -> DataFrame:
    """One row per completed order with a month: its exact line value (NULL-valued orders dropped)."""
    return (
        _completed(fact, status)
        .filter(F.col("order_month").isNotNull())
        .groupBy("order_month", "order_id")
        .agg(F.sum("item_revenue").alias("order_value"))
        .filter(F.col("order_value").isNotNull())
        .withColumn("order_value", F.col("order_value").cast("double"))
    )


def order_value_percentiles(fact: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of order value per month."""
    return (
        completed_order_values(fact, status)
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            nearest_rank("order_value", 0.5).alias("p50"),
            nearest_rank("order_value", 0.9).alias("p90"),
            nearest_rank("order_value", 0.99).alias("p99"),
        )
    )


def addon_attach_rate(
    fact: DataFrame,
    products: DataFrame,
    restaurants: DataFrame,
    addon_category: str = "Add-ons",
    status: str = COMPLETED,
) -> DataFrame:
    """Share of completed orders carrying an add-on, per variant and exposure cell.

    An add-on is a product whose own restaurant has the add-on category; the
    add-on catalogue is a small lookup joined by product.
    """
    addon_ids = (
        products.select("product_id", "restaurant_id")
        .join(
            restaurants.filter(F.col("category") == F.lit(addon_category)).select(
                "restaurant_id"
            ),
            "restaurant_id",
            "left_semi",
        )
        .select("product_id", F.lit(1).alias("is_addon"))
        .dropDuplicates(["product_id"])
    )
    per_order = (
        _completed(fact, status)
        .join(addon_ids, "product_id", "left")
        .groupBy("exp_variant", "is_exp_exposed", "order_id")
        .agg(F.max(F.coalesce(F.col("is_addon"), F.lit(0))).alias("has_addon"))
    )
    return (
        per_order.groupBy("exp_variant", "is_exp_exposed")
        .agg(
            F.count(F.lit(1)).alias("completed_orders"),
            F.sum("has_addon").cast("bigint").alias("addon_orders"),
        )
        .withColumn("attach_rate_pct", pct("addon_orders", "completed_orders"))
    )


def addon_revenue_share(
    fact: DataFrame,
    products: DataFrame,
    restaurants: DataFrame,
    addon_category: str = "Add-ons",
    status: str = COMPLETED,
) -> DataFrame:
    """Completed revenue and the share of it from add-on lines, per variant and exposure cell.

    The carousel's revenue effect beyond the attach rate: how much of what
    people pay comes from the add-ons it offers.
    """
    addon_ids = (
        products.select("product_id", "restaurant_id")
        .join(
            restaurants.filter(F.col("category") == F.lit(addon_category)).select(
                "restaurant_id"
            ),
            "restaurant_id",
            "left_semi",
        )
        .select("product_id", F.lit(True).alias("is_addon"))
        .dropDuplicates(["product_id"])
    )
    lines = _completed(fact, status).join(addon_ids, "product_id", "left")
    per_cell = lines.groupBy("exp_variant", "is_exp_exposed").agg(
        F.sum("item_revenue").alias("__all"),
        F.sum(F.when(F.col("is_addon"), F.col("item_revenue"))).alias("__addon"),
    )
    return per_cell.select(
        "exp_variant",
        "is_exp_exposed",
        money_double("__all").alias("total_revenue"),
        money_double(F.coalesce(F.col("__addon"), F.lit(0))).alias("addon_revenue"),
        pct(F.coalesce(F.col("__addon"), F.lit(0)), F.col("__all")).alias("addon_share_pct"),
    )


# Reference SQL (DuckDB) for the metrics above, each over the fact CTE ``fct``.
# R2(x) is x rounded half to even at 2 decimals.
def _r(expr: str, places: int = 2) -> str:
    return f"(round_even(({expr}) * {10**places}.0, 0) / {10**places}.0)"


DAILY_REVENUE_SQL = f"""
SELECT order_date, completed_orders, total_revenue,
       {_r('total_revenue / nullif(completed_orders, 0)')} AS avg_order_value
FROM (
  SELECT CAST(order_timestamp AS DATE) AS order_date, count(DISTINCT order_id) AS completed_orders,
         CAST(sum(item_revenue) AS DOUBLE) AS total_revenue
  FROM fct WHERE status = 'completed' AND order_timestamp IS NOT NULL GROUP BY 1
)
"""

DAILY_REVENUE_WINDOW_SQL = f"""
SELECT * FROM ({DAILY_REVENUE_SQL})
WHERE order_date BETWEEN DATE '2026-05-15' AND DATE '2026-07-14'
"""

TOP_PRODUCTS_SQL = """
SELECT product_id, product_name, CAST(s AS DOUBLE) AS total_revenue FROM (
  SELECT product_id, product_name, sum(item_revenue) AS s FROM fct
  WHERE status = 'completed' GROUP BY product_id, product_name
) ORDER BY s DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 10
"""

CROSS_SELL_RATE_SQL = f"""
SELECT {_r('count(*) FILTER (WHERE n >= 2) * 100.0 / nullif(count(*), 0)')} AS cross_sell_rate_pct
FROM (SELECT order_id, count(DISTINCT product_id) AS n FROM fct WHERE status = 'completed' GROUP BY order_id)
"""

USER_SUMMARY_SQL = """
SELECT user_id, count(DISTINCT order_id) AS completed_orders,
       count(DISTINCT product_id) AS distinct_products_purchased
FROM fct WHERE status = 'completed' GROUP BY user_id
"""

MONTHLY_REVENUE_SQL = f"""
SELECT order_month, completed_orders, customers, total_revenue,
       {_r('total_revenue / nullif(completed_orders, 0)')} AS avg_order_value
FROM (
  SELECT order_month, count(DISTINCT order_id) AS completed_orders, count(DISTINCT user_id) AS customers,
         CAST(sum(item_revenue) AS DOUBLE) AS total_revenue
  FROM fct WHERE status = 'completed' AND order_month IS NOT NULL GROUP BY order_month
)
"""

REVENUE_BY_CITY_MONTH_SQL = """
SELECT user_city, order_month, count(DISTINCT order_id) AS completed_orders,
       count(DISTINCT user_id) AS customers, CAST(sum(item_revenue) AS DOUBLE) AS total_revenue
FROM fct WHERE status = 'completed' AND order_month IS NOT NULL GROUP BY user_city, order_month
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT restaurant_category, completed_orders, CAST(s AS DOUBLE) AS total_revenue,
       {_r('CAST(s AS DOUBLE) / nullif(CAST(sum(s) OVER () AS DOUBLE), 0) * 100')} AS revenue_share_pct
FROM (
  SELECT restaurant_category, count(DISTINCT order_id) AS completed_orders, sum(item_revenue) AS s
  FROM fct WHERE status = 'completed' GROUP BY restaurant_category
)
"""

PLATFORM_STATUS_MIX_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, platform, status FROM fct),
cell AS (SELECT platform, status, count(*) AS orders FROM o GROUP BY platform, status),
plat AS (SELECT platform, count(DISTINCT order_id) AS n FROM o GROUP BY platform)
SELECT c.platform, c.status, c.orders, {_r('c.orders * 100.0 / p.n')} AS share_pct
FROM cell c JOIN plat p ON c.platform IS NOT DISTINCT FROM p.platform
"""

CHANNEL_PERFORMANCE_SQL = f"""
SELECT acquisition_channel, customers, completed_orders, total_revenue,
       {_r('total_revenue / nullif(customers, 0)')} AS revenue_per_customer
FROM (
  SELECT acquisition_channel, count(DISTINCT user_id) AS customers,
         count(DISTINCT order_id) AS completed_orders, CAST(sum(item_revenue) AS DOUBLE) AS total_revenue
  FROM fct WHERE status = 'completed' GROUP BY acquisition_channel
)
"""

RESTAURANT_LEADERBOARD_SQL = """
SELECT city, rank_in_city, restaurant_id, restaurant_name, completed_orders, total_revenue FROM (
  SELECT r.city, CAST(row_number() OVER (PARTITION BY r.city ORDER BY s DESC NULLS LAST, f.restaurant_id) AS INTEGER) AS rank_in_city,
         f.restaurant_id, r.name AS restaurant_name, completed_orders, CAST(s AS DOUBLE) AS total_revenue
  FROM (SELECT restaurant_id, count(DISTINCT order_id) AS completed_orders, sum(item_revenue) AS s
        FROM fct WHERE status = 'completed' GROUP BY restaurant_id) f
  LEFT JOIN restaurants r ON f.restaurant_id = r.restaurant_id
) WHERE rank_in_city <= 5
"""

TOP_PRODUCTS_MONTHLY_SQL = """
SELECT order_month, rank_in_month, product_id, product_name, total_revenue FROM (
  SELECT order_month, CAST(row_number() OVER (PARTITION BY order_month ORDER BY s DESC NULLS LAST, product_id) AS INTEGER) AS rank_in_month,
         product_id, product_name, CAST(s AS DOUBLE) AS total_revenue
  FROM (SELECT order_month, product_id, product_name, sum(item_revenue) AS s FROM fct
        WHERE status = 'completed' AND order_month IS NOT NULL GROUP BY ALL)
) WHERE rank_in_month <= 3
"""

STATUS_RATES_DAILY_SQL = f"""
SELECT CAST(order_timestamp AS DATE) AS order_date, count(DISTINCT order_id) AS orders,
       {_r("count(DISTINCT order_id) FILTER (WHERE status = 'cancelled') * 100.0 / count(DISTINCT order_id)")} AS cancelled_pct,
       {_r("count(DISTINCT order_id) FILTER (WHERE status = 'refunded') * 100.0 / count(DISTINCT order_id)")} AS refunded_pct
FROM fct WHERE order_timestamp IS NOT NULL GROUP BY 1
"""

HOURLY_ORDER_HEATMAP_SQL = """
SELECT CAST(isodow(order_timestamp) AS INTEGER) AS day_of_week, CAST(hour(order_timestamp) AS INTEGER) AS hour_of_day,
       count(DISTINCT order_id) AS completed_orders
FROM fct WHERE status = 'completed' AND order_timestamp IS NOT NULL GROUP BY 1, 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT line_count, count(*) AS orders, {_r('count(*) * 100.0 / sum(count(*)) OVER ()')} AS share_pct
FROM (SELECT order_id, count(*) AS line_count FROM fct WHERE status = 'completed' GROUP BY order_id)
GROUP BY line_count
"""

ORDER_VALUE_PERCENTILES_SQL = """
SELECT order_month, count(*) AS orders,
       CAST(quantile_disc(v, 0.5) AS DOUBLE) AS p50, CAST(quantile_disc(v, 0.9) AS DOUBLE) AS p90,
       CAST(quantile_disc(v, 0.99) AS DOUBLE) AS p99
FROM (SELECT order_month, order_id, CAST(sum(item_revenue) AS DOUBLE) AS v FROM fct
      WHERE status = 'completed' AND order_month IS NOT NULL GROUP BY 1, 2)
WHERE v IS NOT NULL GROUP BY order_month
"""

ADDON_REVENUE_SHARE_SQL = f"""
WITH addon AS (
  SELECT DISTINCT p.product_id FROM products p JOIN restaurants r ON p.restaurant_id = r.restaurant_id
  WHERE r.category = 'Add-ons'
)
SELECT exp_variant, is_exp_exposed, CAST(sum(item_revenue) AS DOUBLE) AS total_revenue,
       CAST(coalesce(sum(item_revenue) FILTER (WHERE product_id IN (SELECT product_id FROM addon)), 0) AS DOUBLE) AS addon_revenue,
       {_r("CAST(coalesce(sum(item_revenue) FILTER (WHERE product_id IN (SELECT product_id FROM addon)), 0) AS DOUBLE) / nullif(CAST(sum(item_revenue) AS DOUBLE), 0) * 100")} AS addon_share_pct
FROM fct WHERE status = 'completed' GROUP BY exp_variant, is_exp_exposed
"""

ADDON_ATTACH_RATE_SQL = f"""
WITH addon AS (
  SELECT p.product_id FROM products p JOIN restaurants r ON p.restaurant_id = r.restaurant_id
  WHERE r.category = 'Add-ons'
),
o AS (
  SELECT exp_variant, is_exp_exposed, order_id,
         max(CASE WHEN product_id IN (SELECT product_id FROM addon) THEN 1 ELSE 0 END) AS has_addon
  FROM fct WHERE status = 'completed' GROUP BY 1, 2, 3
)
SELECT exp_variant, is_exp_exposed, count(*) AS completed_orders, CAST(sum(has_addon) AS BIGINT) AS addon_orders,
       {_r('sum(has_addon) * 100.0 / count(*)')} AS attach_rate_pct
FROM o GROUP BY 1, 2
"""
