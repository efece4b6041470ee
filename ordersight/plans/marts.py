"""The wide order-line fact and the order-grain building blocks under it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cities import canonical_city
from ..functions.expr import month_key
from ..operators.skew import join_salting_hot_keys, top_keys
from ..sources.tables import Sources
from .assignments import XSELL, exposed_flag, user_experiment_state
from .changes import CURRENT_ORDERS_SQL, apply_order_changes
from .staging import STG_USERS_SQL, line_revenue

FACT_COLUMNS = [
    "item_id",
    "order_id",
    "product_id",
    "product_name",
    "restaurant_category",
    "user_id",
    "user_city",
    "acquisition_channel",
    "restaurant_id",
    "order_timestamp",
    "status",
    "platform",
    "quantity",
    "unit_price",
    "item_revenue",
    "order_revenue",
    "exp_variant",
    "assigned_at",
    "exposed_at",
    "is_exp_exposed",
    "order_month",
]

FACT_SCHEMA = (
    "item_id long, order_id long, product_id long, product_name string, restaurant_category string, "
    "user_id long, user_city string, acquisition_channel string, restaurant_id long, "
    "order_timestamp timestamp_ntz, status string, platform string, quantity int, "
    "unit_price decimal(10,2), item_revenue decimal(18,2), order_revenue decimal(10,2), exp_variant string, "
    "assigned_at timestamp_ntz, exposed_at timestamp_ntz, is_exp_exposed int, order_month int"
)
FACT_SORT = ["status", "order_timestamp", "user_id", "order_id"]


def current_orders(src: Sources) -> DataFrame:
    return apply_order_changes(src["food_orders"], src["order_changes"])


def placed_orders(src: Sources) -> DataFrame:
    """The user of every copied or changed order, to tell who orders most without merging the two."""
    return src["food_orders"].select("user_id").unionByName(src["order_changes"].select("user_id"))


def wide_orders(
    orders: DataFrame,
    users: DataFrame,
    restaurants: DataFrame,
    assignments: DataFrame,
    exposures: DataFrame,
    experiment: str = XSELL,
    placed: DataFrame | None = None,
) -> DataFrame:
    """Orders with every order- and user-grain attribute of the fact.

    The cleaned users, the first assignment and the first exposure are
    reduced together in one aggregation on ``user_id``; orders then meet them
    in one join on ``user_id``, with the most frequent users salted so that a
    user holding a large share of orders is spread over many tasks. Those users
    are counted in ``placed`` if given, so that ``orders`` is not computed twice.
    Restaurants are a small fixed catalogue, looked up by the order's
    restaurant and broadcast when Spark finds it small.
    """
    # Repeated user rows are exact copies; the per-user aggregation collapses them.
    cleaned = users.select(
        "user_id", canonical_city("city").alias("clean_city"), "acquisition_channel"
    )
    per_user = user_experiment_state(assignments, exposures, experiment, users=cleaned)
    # Keys are unique; saying so lets Catalyst drop the lookup when no
    # restaurant column is used downstream. Spark broadcasts this catalogue
    # when its size is under spark.sql.autoBroadcastJoinThreshold (re-checked
    # by adaptive execution at runtime) and falls back to a sort-merge join.
    cats = restaurants.select(
        "restaurant_id", F.col("category").alias("restaurant_category")
    ).dropDuplicates(["restaurant_id"])
    # A few users place a large share of orders: their orders are salted over
    # many tasks instead of all landing in the one partition of their user.
    with_users = join_salting_hot_keys(
        orders,
        per_user,
        "user_id",
        top_keys((orders if placed is None else placed).select("user_id"), "user_id"),
        spread_by=["order_id"],
    )
    return (
        with_users.join(cats, "restaurant_id", "left")
        .select(
            "order_id",
            "user_id",
            "user_city",
            "acquisition_channel",
            "restaurant_id",
            "restaurant_category",
            "order_timestamp",
            "status",
            "platform",
            F.col("total").alias("order_revenue"),
            "exp_variant",
            "assigned_at",
            "exposed_at",
        )
    )


def fact_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines with their product name, clustered by order.

    Lines are hash-partitioned by ``order_id`` once: the de-duplication of
    copied lines and the join to orders both use that partitioning. Names follow
    after it, so that they are not shuffled; the catalogue is broadcast when its
    size allows, which leaves the lines where they are.
    """
    names = products.select("product_id", F.col("name").alias("product_name")).dropDuplicates(
        ["product_id"]
    )
    return (
        items.filter(F.col("order_id").isNotNull())
        .repartition("order_id")
        .dropDuplicates(["order_id", "item_id"])
        .join(names, "product_id", "left")
    )


def build_fact(
    items: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    restaurants: DataFrame,
    assignments: DataFrame,
    exposures: DataFrame,
    experiment: str = XSELL,
    placed: DataFrame | None = None,
    copied: bool = False,
) -> DataFrame:
    """One wide row per order line of a current order (``orders`` already has changes applied).

    With ``copied``, rows of ``orders`` may repeat. They are dropped where the orders meet
    their lines, which costs no shuffle of its own.
    """
    lines = fact_lines(items, products)
    ords = wide_orders(orders, users, restaurants, assignments, exposures, experiment, placed)
    if copied:
        ords = ords.repartition("order_id").dropDuplicates(["order_id"])
    return lines.join(ords, "order_id", "inner").select(
        "item_id",
        "order_id",
        "product_id",
        "product_name",
        "restaurant_category",
        "user_id",
        "user_city",
        "acquisition_channel",
        "restaurant_id",
        "order_timestamp",
        "status",
        "platform",
        "quantity",
        F.col("price").alias("unit_price"),
        line_revenue().alias("item_revenue"),
        "order_revenue",
        "exp_variant",
        "assigned_at",
        "exposed_at",
        exposed_flag().alias("is_exp_exposed"),
        month_key("order_timestamp").alias("order_month"),
    )


def fct_order_items(src: Sources, experiment: str = XSELL, with_changes: bool = True) -> DataFrame:
    """The wide fact from a source folder: one row per line of a current order.

    Orders are the copy with the change feed applied (``with_changes=False``
    gives the fact of the copy alone).
    """
    orders = current_orders(src) if with_changes else src["food_orders"]
    return build_fact(
        src["order_items"],
        orders,
        src["users"],
        src["products"],
        src["restaurants"],
        src["experiment_assignments"],
        src["experiment_exposures"],
        experiment,
        placed_orders(src),
        copied=not with_changes,
    )


# Reference SQL (DuckDB) for the wide fact, written as plain joins over the
# source tables; the other reference queries read it as the CTE ``fct``.
def fact_sql(orders_sql: str) -> str:
    """Reference SQL of the fact over a given set of orders (with or without changes applied)."""
    return _FACT_TEMPLATE.replace("{orders}", orders_sql)


_FACT_TEMPLATE = f"""
WITH cur AS ({{orders}}),
users_clean AS ({STG_USERS_SQL}),
fa AS (
  SELECT user_id, variant, assigned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY assigned_at ASC NULLS LAST, assignment_id) AS rn
    FROM experiment_assignments WHERE experiment_name = 'xsell_reco_v1' AND user_id IS NOT NULL
  ) WHERE rn = 1
),
fe AS (
  SELECT user_id, min(exposed_at) AS exposed_at FROM experiment_exposures
  WHERE experiment_name = 'xsell_reco_v1' AND user_id IS NOT NULL GROUP BY user_id
),
items AS (SELECT DISTINCT * FROM order_items)
SELECT i.item_id, i.order_id, i.product_id, p.name AS product_name,
       r.category AS restaurant_category, o.user_id, u.clean_city AS user_city,
       u.acquisition_channel, o.restaurant_id, o.order_timestamp, o.status, o.platform,
       i.quantity, i.price AS unit_price, CAST(i.quantity * i.price AS DECIMAL(18,2)) AS item_revenue,
       o.total AS order_revenue, fa.variant AS exp_variant, fa.assigned_at, fe.exposed_at,
       CASE WHEN fe.exposed_at <= o.order_timestamp THEN 1 ELSE 0 END AS is_exp_exposed,
       CAST(year(o.order_timestamp) * 100 + month(o.order_timestamp) AS INTEGER) AS order_month
FROM items i
JOIN cur o ON i.order_id = o.order_id
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN restaurants r ON o.restaurant_id = r.restaurant_id
LEFT JOIN users_clean u ON o.user_id = u.user_id
LEFT JOIN fa ON o.user_id = fa.user_id
LEFT JOIN fe ON o.user_id = fe.user_id
"""

FCT_ORDER_ITEMS_SQL = fact_sql(CURRENT_ORDERS_SQL)
COPY_FACT_SQL = fact_sql("SELECT DISTINCT * FROM food_orders")


def with_fact(select_sql: str) -> str:
    """Prefix a reference query with the fact as the CTE ``fct``."""
    body = select_sql.strip()
    if body[:4].upper() == "WITH":
        return f"WITH fct AS ({FCT_ORDER_ITEMS_SQL}),\n{body[4:]}"
    return f"WITH fct AS ({FCT_ORDER_ITEMS_SQL})\n{body}"
