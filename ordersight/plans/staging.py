"""Staging: typed, de-duplicated and cleaned views of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cities import CITY_ALIASES, UNKNOWN_CITY, ascii_lower, canonical_city
from ..operators.dedup import distinct_by_key
from ..sources.schemas import LINE_MONEY


def stg_users(users: DataFrame) -> DataFrame:
    """One row per user with the typed city mapped to a canonical label.

    Repeated user rows are exact copies and collapse to one.
    """
    return distinct_by_key(users, ["user_id"]).select(
        "user_id",
        "signup_date",
        canonical_city("city").alias("clean_city"),
        "acquisition_channel",
    )


def dim_users(users: DataFrame) -> DataFrame:
    """The user dimension: the cleaned users, one row per user_id."""
    return stg_users(users)


def stg_orders(orders: DataFrame) -> DataFrame:
    """One row per copied order; ``total`` is named ``order_revenue``. Nothing is filtered."""
    return distinct_by_key(orders, ["order_id"]).select(
        "order_id",
        "user_id",
        "restaurant_id",
        "order_timestamp",
        "status",
        F.col("total").alias("order_revenue"),
        "platform",
        "basket_size",
    )


def line_revenue() -> F.Column:
    """quantity x unit price, exact in decimal; NULL when either is NULL."""
    return (F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast(LINE_MONEY)


def stg_order_items(items: DataFrame) -> DataFrame:
    """One row per order line with its revenue; orphan lines are kept."""
    return distinct_by_key(items, ["item_id"]).select(
        "item_id",
        "order_id",
        "product_id",
        "quantity",
        "price",
        line_revenue().alias("item_revenue"),
    )


def city_alias_report(users: DataFrame) -> DataFrame:
    """Every raw city spelling as stored, its canonical label and its distinct users.

    Used to maintain the alias list: a frequent spelling that lands in
    ``Unknown`` is a candidate for a new alias.
    """
    return (
        users.groupBy(F.col("city").alias("raw_city"))
        .agg(F.count_distinct("user_id").alias("users"))
        .select("raw_city", canonical_city("raw_city").alias("clean_city"), "users")
    )


def city_alias_suggestions(
    users: DataFrame, aliases: dict[str, tuple[str, ...]] = CITY_ALIASES, most_edits: int = 2
) -> DataFrame:
    """A likely label for every typed city that the alias list misses, null where none is near.

    The label with the nearest known spelling is proposed, if it is at most
    ``most_edits`` letters away and no other label is as near. Outer white space and
    the case of A to Z make no difference. The correct name of a label counts as
    known here. Users are counted per spelling first, so each is compared once.
    """
    typed = (
        users.filter(F.col("city").isNotNull() & (canonical_city("city", aliases) == UNKNOWN_CITY))
        .groupBy(F.col("city").alias("raw_city"))
        .agg(F.count_distinct("user_id").alias("users"))
    )
    key = ascii_lower(F.btrim("raw_city", F.lit(" \t\n\r\u00a0")))
    near = F.array_sort(
        F.array(
            *(
                F.struct(F.least(*(F.levenshtein(key, F.lit(w)) for w in {*known, label.lower()}), F.lit(1 << 30)).alias("edits"), F.lit(label).alias("label"))
                for label, known in aliases.items()
            ),
            F.struct(F.lit(most_edits + 1).alias("edits"), F.lit(None).cast("string").alias("label")),
        )
    )
    best, second = near[0], near[1]
    return typed.withColumn("suggested_city", F.when(best["edits"] < second["edits"], best["label"]))


# Reference SQL (DuckDB) for the canonical city of a typed city.
_KEY_SQL = "translate(trim(city, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
CLEAN_CITY_SQL = f"""CASE
    WHEN {_KEY_SQL} IN ('cario', 'cairo') THEN 'Cairo'
    WHEN {_KEY_SQL} IN ('northsinai', 'north  sinai', 'sinai') THEN 'North Sinai'
    WHEN {_KEY_SQL} IN ('giza', 'gizaa', 'giiza') THEN 'Giza'
    WHEN {_KEY_SQL} IN ('alex', 'alexandria', 'alaxandria') THEN 'Alexandria'
    ELSE 'Unknown' END"""

STG_USERS_SQL = f"""
SELECT DISTINCT user_id, signup_date, {CLEAN_CITY_SQL} AS clean_city, acquisition_channel
FROM users
"""

STG_ORDERS_SQL = """
SELECT DISTINCT order_id, user_id, restaurant_id, order_timestamp, status,
       total AS order_revenue, platform, basket_size
FROM food_orders
"""

STG_ORDER_ITEMS_SQL = """
SELECT DISTINCT item_id, order_id, product_id, quantity, price,
       CAST(quantity * price AS DECIMAL(18,2)) AS item_revenue
FROM order_items
"""

CITY_ALIAS_REPORT_SQL = f"""
SELECT city AS raw_city, {CLEAN_CITY_SQL} AS clean_city, count(DISTINCT user_id) AS users
FROM users GROUP BY city
"""

CITY_ALIAS_SUGGESTIONS_SQL = f"""
WITH known(label, word) AS (VALUES
  ('Cairo', 'cario'), ('Cairo', 'cairo'), ('North Sinai', 'northsinai'), ('North Sinai', 'north  sinai'), ('North Sinai', 'sinai'),
  ('North Sinai', 'north sinai'), ('Giza', 'giza'), ('Giza', 'gizaa'), ('Giza', 'giiza'), ('Alexandria', 'alex'),
  ('Alexandria', 'alexandria'), ('Alexandria', 'alaxandria')),
typed AS (SELECT city AS raw_city, count(DISTINCT user_id) AS users FROM users
          WHERE city IS NOT NULL AND {CLEAN_CITY_SQL} = 'Unknown' GROUP BY city),
-- One letter for each that is not ASCII, as the distance there counts bytes.
d AS (SELECT raw_city, label, min(levenshtein(regexp_replace(translate(trim(raw_city, concat(' ', chr(9), chr(10), chr(13), chr(160))),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x7F]', '?', 'g'), word)) AS edits
      FROM typed, known GROUP BY ALL),
b AS (SELECT raw_city, min(edits) AS edits FROM d GROUP BY raw_city)
SELECT raw_city, users, (SELECT CASE WHEN count(*) = 1 AND min(edits) <= 2 THEN min(label) END FROM d
                         WHERE d.raw_city = typed.raw_city AND d.edits = b.edits) AS suggested_city
FROM typed JOIN b USING (raw_city)
"""
