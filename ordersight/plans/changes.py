"""The order change feed: folding it into the orders copy and reading it as history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import minutes_between
from ..operators.dedup import distinct_by_key, pick_per_key
from ..operators.percentiles import nearest_rank
from ..operators.upsert import apply_changes
from ..sources.schemas import LINE_MONEY, ORDER_FIELDS

DELETE_OP = "delete"
COPIED_AT = "2026-08-17 00:00:00"


def apply_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Current state of every order: the copy with the change feed folded in.

    For an order with change rows, the row with the highest ``change_id``
    decides, whatever order the rows arrived in: a delete removes the order,
    anything else replaces it with that row's order columns. Orders without
    changes keep their copied row; a change can create an order.

    The copy and the feed are unioned and reduced with a single aggregation
    on ``order_id`` (copy rows rank below every change), so repeated rows,
    late rows and the merge itself cost one shuffle, combined map-side.
    Applying the same feed to the result again changes nothing.
    """
    return apply_changes(
        orders,
        changes,
        ["order_id"],
        sequence=F.col("change_id"),
        deleted=F.col("op") == F.lit(DELETE_OP),
        columns=ORDER_FIELDS,
    )


def order_versions(orders: DataFrame, changes: DataFrame, copied_at: str = COPIED_AT) -> DataFrame:
    """Every known state of every order: its copied row, then its change rows.

    ``sequence`` is the change's id, 0 for the copy; ``known_at`` is when the change
    was made, for the copy when it was taken. Repeated rows count once.
    """
    values = [c for c in ORDER_FIELDS if c != "order_id"]
    copy = distinct_by_key(orders, ["order_id"]).select(
        "order_id", F.lit(0).cast("long").alias("sequence"), F.lit("copy").alias("op"), *values,
        F.lit(copied_at).cast("timestamp_ntz").alias("known_at"),
    )
    feed = distinct_by_key(changes, ["change_id"]).select(
        "order_id", F.col("change_id").alias("sequence"), "op", *values, F.col("changed_at").alias("known_at")
    )
    return copy.unionByName(feed)


def order_history(versions: DataFrame) -> DataFrame:
    """The versions of each order in sequence, with the period in which each was valid.

    A version holds from its own time on, or from that of an earlier version if
    that is later, so time never runs backwards and periods never overlap. The
    last version is current unless it is a deletion.
    """
    in_turn = Window.partitionBy("order_id").orderBy(F.col("op") != "copy", "sequence")
    begun = versions.select(
        "order_id",
        F.row_number().over(in_turn).alias("version"),
        "op",
        *[c for c in ORDER_FIELDS if c != "order_id"],
        F.max("known_at").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)).alias("valid_from"),
    )
    following = Window.partitionBy("order_id").orderBy("version")
    last = F.lead("version").over(following).isNull()
    return begun.select(
        "*",
        F.lead("valid_from").over(following).alias("valid_to"),
        (last & ~F.col("op").eqNullSafe(DELETE_OP)).alias("is_current"),
    )


def revenue_restatement(orders: DataFrame, changes: DataFrame, status: str = "completed") -> DataFrame:
    """Per day, completed revenue as copied and as it is now, and what made the difference.

    Each order's copied row meets its current row once. A copied row that counted
    is refunded, cancelled or deleted by what its order is now; a current row whose
    copied row did not count is added. ``corrected`` is the rest: changed totals,
    moved dates and other statuses. Orders without a time form a day of their own (null).
    """
    fields = ("status", "total", "order_timestamp")

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("order_id", F.struct(*fields).alias(name))

    both = side(distinct_by_key(orders, ["order_id"]), "was").join(side(apply_order_changes(orders, changes), "now"), "order_id", "full")
    counted, counts = (F.coalesce(F.col(f"{s}.status") == status, F.lit(False)) for s in ("was", "now"))
    was, now = (F.coalesce(f"{s}.total", F.lit(0).cast(LINE_MONEY)) for s in ("was", "now"))
    ended = {
        "refunded": F.col("now.status").eqNullSafe("refunded"),
        "cancelled": F.col("now.status").eqNullSafe("cancelled"),
        "deleted": F.col("now").isNull(),
    }

    def entry(day: str, **amounts: Column) -> Column:
        names = ("copied_revenue", "current_revenue", *ended, "added")
        return F.struct(F.to_date(day).alias("order_date"), *(amounts.get(n, F.lit(0)).cast(LINE_MONEY).alias(n) for n in names))

    old = entry("was.order_timestamp", copied_revenue=was, **{n: F.when(c, was).otherwise(0) for n, c in ended.items()})
    new = entry("now.order_timestamp", current_revenue=now, added=F.when(~counted, now).otherwise(0))
    entries = both.select(F.inline(F.array_compact(F.array(F.when(counted, old), F.when(counts, new)))))
    amounts = [c for c in entries.columns if c != "order_date"]
    days = entries.groupBy("order_date").agg(*(F.sum(c).cast(LINE_MONEY).alias(c) for c in amounts))
    rest = F.expr("current_revenue - copied_revenue + refunded + cancelled + deleted - added")
    return days.withColumn("corrected", rest.cast(LINE_MONEY))


def order_status_transitions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Counts of status changes in the feed, from the previous status to the new one.

    Each changed order's history is its copied status (NULL when the copy
    lacks the order) followed by its change rows in ``change_id`` order; a
    delete has status ``deleted``. Consecutive equal statuses are not a
    transition. Histories are per order, so the window stays small per key.
    """
    feed = distinct_by_key(changes, ["change_id"]).select(
        "order_id",
        F.lit(1).alias("__step"),
        F.col("change_id").alias("__seq"),
        F.when(F.col("op") == F.lit(DELETE_OP), F.lit("deleted"))
        .otherwise(F.col("status"))
        .alias("status"),
    )
    changed_ids = feed.select("order_id").distinct()
    start = (
        distinct_by_key(orders.select("order_id", "status"), ["order_id"])
        .join(changed_ids, "order_id", "left_semi")
        .select("order_id", F.lit(0).alias("__step"), F.lit(None).cast("bigint").alias("__seq"), "status")
    )
    history = feed.unionByName(start)
    w = Window.partitionBy("order_id").orderBy("__step", "__seq")
    steps = history.select(
        "__step",
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
    ).filter(F.col("__step") == 1)
    return (
        steps.filter(~F.col("from_status").eqNullSafe(F.col("to_status")))
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def fulfillment_time(changes: DataFrame) -> DataFrame:
    """Minutes from an order being placed to being completed, per platform.

    Orders considered are those created in the feed by an insert with status
    ``placed``; completion is the first later change (by ``change_id``) with
    status ``completed``.
    """
    feed = distinct_by_key(changes, ["change_id"])
    placed = pick_per_key(
        feed.filter((F.col("op") == F.lit("insert")) & (F.col("status") == F.lit("placed"))),
        ["order_id"],
        rank=[-F.col("change_id")],
        columns=["change_id", "changed_at", "platform"],
    )
    completions = feed.filter(F.col("status") == F.lit("completed")).select(
        "order_id", F.col("change_id").alias("done_id"), F.col("changed_at").alias("done_at")
    )
    first_done = pick_per_key(
        placed.join(completions, "order_id").filter(F.col("done_id") > F.col("change_id")),
        ["order_id"],
        rank=[-F.col("done_id")],
        columns=["done_at"],
    )
    timed = placed.join(first_done, "order_id", "left").select(
        "platform", minutes_between("done_at", "changed_at").alias("minutes")
    )
    return timed.groupBy("platform").agg(
        F.count(F.lit(1)).alias("placed_orders"),
        F.count("minutes").alias("completed_orders"),
        nearest_rank("minutes", 0.5).alias("median_minutes"),
        nearest_rank("minutes", 0.9).alias("p90_minutes"),
    )


# Reference SQL (DuckDB) for the current orders: the newest change wins, a
# delete removes the order, orders without changes keep their copied row.
CURRENT_ORDERS_SQL = """
SELECT order_id, user_id, restaurant_id, order_timestamp, status, total, platform, basket_size
FROM (SELECT DISTINCT * FROM food_orders) f
WHERE order_id NOT IN (SELECT order_id FROM order_changes)
UNION ALL
SELECT order_id, user_id, restaurant_id, order_timestamp, status, total, platform, basket_size
FROM (SELECT DISTINCT * FROM order_changes) c
WHERE change_id = (SELECT max(c2.change_id) FROM order_changes c2 WHERE c2.order_id = c.order_id)
  AND op <> 'delete'
"""

APPLY_ORDER_CHANGES_SQL = CURRENT_ORDERS_SQL

ORDER_STATUS_TRANSITIONS_SQL = """
WITH ch AS (SELECT DISTINCT * FROM order_changes),
hist AS (
  SELECT order_id, 0 AS step, CAST(NULL AS BIGINT) AS seq, status
  FROM (SELECT DISTINCT order_id, status FROM food_orders)
  WHERE order_id IN (SELECT order_id FROM ch)
  UNION ALL
  SELECT order_id, 1, change_id, CASE WHEN op = 'delete' THEN 'deleted' ELSE status END FROM ch
),
st AS (SELECT step, lag(status) OVER (PARTITION BY order_id ORDER BY step, seq) AS from_status,
              status AS to_status FROM hist)
SELECT from_status, to_status, count(*) AS transitions FROM st
WHERE step = 1 AND from_status IS DISTINCT FROM to_status GROUP BY ALL
"""

FULFILLMENT_TIME_SQL = """
WITH ch AS (SELECT DISTINCT * FROM order_changes),
p AS (SELECT order_id, change_id, changed_at, platform FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY change_id) AS rn
        FROM ch WHERE op = 'insert' AND status = 'placed') WHERE rn = 1),
d AS (SELECT p.order_id, min(c.change_id) AS done_id FROM p
      JOIN ch c ON c.order_id = p.order_id AND c.change_id > p.change_id AND c.status = 'completed'
      GROUP BY p.order_id),
t AS (SELECT p.platform, date_diff('microsecond', p.changed_at, c.changed_at) / 60000000.0 AS minutes
      FROM p LEFT JOIN d ON p.order_id = d.order_id LEFT JOIN ch c ON c.change_id = d.done_id)
SELECT platform, count(*) AS placed_orders, count(minutes) AS completed_orders,
       CAST(quantile_disc(minutes, 0.5) AS DOUBLE) AS median_minutes,
       CAST(quantile_disc(minutes, 0.9) AS DOUBLE) AS p90_minutes
FROM t GROUP BY platform
"""

ORDER_HISTORY_SQL = """
WITH v AS (
  SELECT order_id, 0 AS seq, 'copy' AS op, user_id, restaurant_id, order_timestamp, status, total, platform, basket_size,
         TIMESTAMP '2026-08-17 00:00:00' AS known_at
  FROM (SELECT DISTINCT * FROM food_orders)
  UNION ALL
  SELECT order_id, change_id, op, user_id, restaurant_id, order_timestamp, status, total, platform, basket_size, changed_at
  FROM (SELECT DISTINCT * FROM order_changes)
),
n AS (SELECT *, row_number() OVER w AS version, max(known_at) OVER w AS valid_from FROM v
      WINDOW w AS (PARTITION BY order_id ORDER BY op <> 'copy', seq ROWS UNBOUNDED PRECEDING))
SELECT order_id, version, op, user_id, restaurant_id, order_timestamp, status, total, platform, basket_size, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(version) OVER w IS NULL AND op <> 'delete' AS is_current
FROM n WINDOW w AS (PARTITION BY order_id ORDER BY version)
"""

REVENUE_RESTATEMENT_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
was AS (SELECT order_id, CAST(order_timestamp AS DATE) AS day, coalesce(total, 0) AS total FROM (SELECT DISTINCT * FROM food_orders)
        WHERE status = 'completed'),
now AS (SELECT order_id, CAST(order_timestamp AS DATE) AS day, coalesce(total, 0) AS total FROM cur WHERE status = 'completed'),
parts AS (
  SELECT day, total AS copied, 0 AS present, CASE WHEN c.status = 'refunded' THEN total ELSE 0 END AS refunded,
         CASE WHEN c.status = 'cancelled' THEN total ELSE 0 END AS cancelled,
         CASE WHEN c.order_id IS NULL THEN total ELSE 0 END AS deleted, 0 AS added
  FROM was LEFT JOIN (SELECT order_id, status FROM cur) c USING (order_id)
  UNION ALL
  SELECT day, 0, total, 0, 0, 0, CASE WHEN order_id IN (SELECT order_id FROM was) THEN 0 ELSE total END FROM now
)
SELECT day AS order_date, sum(copied) AS copied_revenue, sum(present) AS current_revenue, sum(refunded) AS refunded,
       sum(cancelled) AS cancelled, sum(deleted) AS deleted, sum(added) AS added,
       sum(present) - sum(copied) + sum(refunded) + sum(cancelled) + sum(deleted) - sum(added) AS corrected
FROM parts GROUP BY day
"""
