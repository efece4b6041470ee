"""Customer behaviour over the wide fact: cohorts, repeat buying, recency and gaps.

Line-grain rows are first reduced to one row per (user, order) or per
(user, month) with hash aggregations, and only those smaller frames are
joined to the user dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import days_between, money_double, month_key, pct, ratio
from ..operators.percentiles import join_on_groups, nearest_ranks
from .changes import CURRENT_ORDERS_SQL
from .metrics import COMPLETED
from .staging import stg_users

AS_OF_DATE = "2026-09-01"


def _completed(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("status") == F.lit(COMPLETED))


def _month_index(month: F.Column) -> F.Column:
    """A month key yyyymm as a running month number (year * 12 + month)."""
    return F.floor(month / 100) * 12 + month % 100


def cohort_retention(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Share of each signup-month cohort with a completed order N months after signing up."""
    cohort = stg_users(users).select("user_id", month_key("signup_date").alias("signup_month"))
    sizes = cohort.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        _completed(fact)
        .filter(F.col("order_month").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", "order_month")
        .distinct()
        .join(cohort, "user_id")
        .withColumn(
            "months_since",
            (_month_index(F.col("order_month")) - _month_index(F.col("signup_month"))).cast("int"),
        )
        .filter(F.col("months_since") >= 0)
        .groupBy("signup_month", "months_since")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    return active.join(sizes, "signup_month").select(
        "signup_month",
        "months_since",
        "cohort_size",
        "active_users",
        pct("active_users", "cohort_size").alias("retention_pct"),
    )


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """Per acquisition channel: paying customers and the share with a second completed order."""
    per_user = (
        _completed(fact)
        .filter(F.col("user_id").isNotNull())
        .groupBy("acquisition_channel", "user_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return (
        per_user.groupBy("acquisition_channel")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
        )
        .withColumn("repeat_rate_pct", pct("repeat_customers", "customers"))
    )


def time_to_first_order(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Per acquisition channel: signups, converted users and days from signup to first order."""
    first = (
        _completed(fact)
        .filter(F.col("user_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .groupBy("user_id")
        .agg(F.min("order_timestamp").alias("first_order_at"))
    )
    joined = stg_users(users).join(first, "user_id", "left")
    counts = (
        joined.select(
            "acquisition_channel", days_between("first_order_at", "signup_date").alias("days")
        )
        .groupBy("acquisition_channel", "days")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_channel = counts.groupBy("acquisition_channel").agg(
        F.sum("n").alias("signups"),
        F.sum(F.when(F.col("days").isNotNull(), F.col("n")).otherwise(0)).alias("converted"),
    )
    days = nearest_ranks(
        counts, ["acquisition_channel"], "days", {"median_days": 0.5, "p90_days": 0.9}, [1, 1 / 1440]
    )
    return join_on_groups(per_channel, days, ["acquisition_channel"], "left")


def consecutive_gaps(orders: DataFrame, bucket: str = "hour") -> DataFrame:
    """Each order with the time of the same user's previous order (NULL for the first).

    Orders are cut into (user, time bucket) groups: within a group the
    previous order comes from a window sorted by time and order id; the first
    order of a group takes the latest time of the user's previous non-empty
    bucket, found by a window over per-bucket summaries. No task ever holds
    all of one user's orders: a group is one user's orders in one bucket, and
    the summary window has one row per bucket in which the user ordered, a
    number bounded by the time span, not by the data volume.
    """
    keyed = orders.withColumn("__bucket", F.date_trunc(bucket, "order_timestamp"))
    within = Window.partitionBy("user_id", "__bucket").orderBy("order_timestamp", "order_id")
    inner = keyed.withColumn("__prev_in", F.lag("order_timestamp").over(within))
    per_bucket = keyed.groupBy("user_id", "__bucket").agg(
        F.max("order_timestamp").alias("__bucket_last")
    )
    across = Window.partitionBy("user_id").orderBy("__bucket")
    before = per_bucket.select(
        "user_id", "__bucket", F.lag("__bucket_last").over(across).alias("__prev_bucket")
    )
    return inner.join(before, ["user_id", "__bucket"]).select(
        *orders.columns,
        F.coalesce(F.col("__prev_in"), F.col("__prev_bucket")).alias("previous_at"),
    )


def reorder_interval(fact: DataFrame) -> DataFrame:
    """Per repeat customer: mean, latest and longest gap in days between completed orders.

    The mean needs no ordering ((last - first) / (orders - 1)); the latest
    and longest gaps come from ``consecutive_gaps`` over the user's distinct
    orders, sorted by time and then order id, and are then reduced per user
    by a map-side combined aggregation.
    """
    orders = (
        _completed(fact)
        .filter(F.col("user_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .select("user_id", "order_id", "order_timestamp")
        .distinct()
    )
    gaps = consecutive_gaps(orders).withColumn(
        "gap", days_between(F.col("order_timestamp"), F.col("previous_at"))
    )
    latest = F.struct(F.col("order_timestamp"), F.col("order_id"), F.col("gap"))
    per_user = gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_timestamp").alias("__first"),
        F.max("order_timestamp").alias("__last"),
        F.max(latest).alias("__latest"),
        F.max("gap").alias("max_gap_days"),
    )
    return per_user.filter(F.col("orders") >= 2).select(
        "user_id",
        "orders",
        (days_between("__last", "__first") / (F.col("orders") - F.lit(1))).alias("mean_gap_days"),
        F.col("__latest.gap").alias("last_gap_days"),
        "max_gap_days",
    )


def user_rfm(fact: DataFrame, as_of: str = AS_OF_DATE) -> DataFrame:
    """Recency, frequency and monetary value per customer as of a date."""
    return (
        _completed(fact)
        .filter(F.col("user_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .groupBy("user_id")
        .agg(
            F.to_date(F.max("order_timestamp")).alias("last_order_date"),
            F.count_distinct("order_id").alias("frequency"),
            money_double(F.sum("item_revenue")).alias("monetary"),
        )
        .select(
            "user_id",
            "last_order_date",
            F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date")).alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def new_vs_returning_daily(fact: DataFrame) -> DataFrame:
    """Per day: customers ordering for the first time and returning customers."""
    days = (
        _completed(fact)
        .filter(F.col("user_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .select("user_id", F.to_date("order_timestamp").alias("order_date"))
        .distinct()
    )
    first = days.groupBy("user_id").agg(F.min("order_date").alias("first_date"))
    return (
        days.join(first, "user_id")
        .groupBy("order_date")
        .agg(
            F.count_if(F.col("order_date") == F.col("first_date")).alias("new_customers"),
            F.count_if(F.col("order_date") > F.col("first_date")).alias("returning_customers"),
        )
    )


def active_customers_rolling(orders: DataFrame, windows: tuple[int, ...] = (1, 7, 30), status: str = COMPLETED) -> DataFrame:
    """Per calendar day, the customers who ordered in the days up to it, exact for every window.

    A customer's order keeps them active for the length of a window; periods that
    touch are merged. So each customer adds one where a period begins and takes one
    away where it ends, and the running sum over the days is the distinct count. No
    row is copied per day of a window.
    """
    days = (
        orders.filter((F.col("status") == F.lit(status)) & F.col("user_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .select("user_id", F.to_date("order_timestamp").alias("day"))
        .distinct()
    )
    own = Window.partitionBy("user_id").orderBy("day")
    gaps = days.select(
        "day",
        F.date_diff("day", F.lag("day").over(own)).alias("since"),
        F.date_diff(F.lead("day").over(own), "day").alias("until"),
    )

    def step(day: F.Column, n: int, window: int) -> F.Column:
        return F.struct(day.alias("activity_date"), *(F.lit(n if w == window else 0).alias(f"active_{w}d") for w in windows))

    steps = [
        edge
        for w in windows
        for edge in (
            F.when(F.coalesce(F.col("since") > w, F.lit(True)), step(F.col("day"), 1, w)),
            F.when(F.coalesce(F.col("until") > w, F.lit(True)), step(F.date_add("day", w), -1, w)),
        )
    ]
    names = [f"active_{w}d" for w in windows]
    changes = gaps.select(F.inline(F.array_compact(F.array(*steps)))).groupBy("activity_date").agg(*(F.sum(n).alias(n) for n in names))
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter(F.col("first").isNotNull())
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("activity_date"))
    # One row per day from here on.
    so_far = Window.orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)
    counts = calendar.join(changes, "activity_date", "left").select(
        "activity_date", *(F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names)
    )
    return counts.withColumn("stickiness", ratio(names[0], names[-1]))


# Reference SQL (DuckDB) for the queries above; fact-based ones read the CTE ``fct``.
def _r(expr: str, places: int = 2) -> str:
    return f"(round_even(({expr}) * {10**places}.0, 0) / {10**places}.0)"


_USERS = """(SELECT DISTINCT user_id, signup_date, acquisition_channel FROM users)"""

COHORT_RETENTION_SQL = f"""
WITH c AS (SELECT user_id, CAST(year(signup_date) * 100 + month(signup_date) AS INTEGER) AS signup_month FROM {_USERS}),
s AS (SELECT signup_month, count(*) AS cohort_size FROM c GROUP BY signup_month),
a AS (
  SELECT c.signup_month,
         CAST((f.order_month // 100) * 12 + f.order_month % 100 - ((c.signup_month // 100) * 12 + c.signup_month % 100) AS INTEGER) AS months_since,
         count(DISTINCT f.user_id) AS active_users
  FROM fct f JOIN c ON f.user_id = c.user_id
  WHERE f.status = 'completed' AND f.order_month IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.signup_month, a.months_since, s.cohort_size, a.active_users,
       {_r('CAST(a.active_users AS DOUBLE) / s.cohort_size * 100')} AS retention_pct
FROM a JOIN s ON a.signup_month = s.signup_month
WHERE a.months_since >= 0
"""

REPEAT_PURCHASE_RATE_SQL = f"""
SELECT acquisition_channel, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       {_r('CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) * 100')} AS repeat_rate_pct
FROM (SELECT acquisition_channel, user_id, count(DISTINCT order_id) AS n FROM fct
      WHERE status = 'completed' AND user_id IS NOT NULL GROUP BY 1, 2)
GROUP BY acquisition_channel
"""

TIME_TO_FIRST_ORDER_SQL = f"""
WITH f AS (SELECT user_id, min(order_timestamp) AS first_at FROM fct
           WHERE status = 'completed' AND order_timestamp IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id),
d AS (SELECT u.acquisition_channel, date_diff('microsecond', u.signup_date, f.first_at) / 86400000000.0 AS days
      FROM {_USERS} u LEFT JOIN f ON u.user_id = f.user_id)
SELECT acquisition_channel, count(*) AS signups, count(days) AS converted,
       CAST(quantile_disc(days, 0.5) AS DOUBLE) AS median_days, CAST(quantile_disc(days, 0.9) AS DOUBLE) AS p90_days
FROM d GROUP BY acquisition_channel
"""

REORDER_INTERVAL_SQL = """
WITH o AS (SELECT DISTINCT user_id, order_id, order_timestamp FROM fct
           WHERE status = 'completed' AND user_id IS NOT NULL AND order_timestamp IS NOT NULL),
g AS (SELECT user_id, order_id, order_timestamp,
             date_diff('microsecond', lag(order_timestamp) OVER w, order_timestamp) / 86400000000.0 AS gap,
             row_number() OVER (PARTITION BY user_id ORDER BY order_timestamp DESC, order_id DESC) AS rev
      FROM o WINDOW w AS (PARTITION BY user_id ORDER BY order_timestamp, order_id))
SELECT user_id, count(*) AS orders,
       date_diff('microsecond', min(order_timestamp), max(order_timestamp)) / 86400000000.0 / (count(*) - 1) AS mean_gap_days,
       max(gap) FILTER (WHERE rev = 1) AS last_gap_days, max(gap) AS max_gap_days
FROM g GROUP BY user_id HAVING count(*) >= 2
"""

USER_RFM_SQL = """
SELECT user_id, CAST(max(order_timestamp) AS DATE) AS last_order_date,
       CAST(date_diff('day', CAST(max(order_timestamp) AS DATE), DATE '2026-09-01') AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, CAST(sum(item_revenue) AS DOUBLE) AS monetary
FROM fct WHERE status = 'completed' AND user_id IS NOT NULL AND order_timestamp IS NOT NULL
GROUP BY user_id
"""

NEW_VS_RETURNING_DAILY_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(order_timestamp AS DATE) AS order_date FROM fct
           WHERE status = 'completed' AND user_id IS NOT NULL AND order_timestamp IS NOT NULL),
f AS (SELECT user_id, min(order_date) AS first_date FROM d GROUP BY user_id)
SELECT order_date, count(*) FILTER (WHERE order_date = first_date) AS new_customers,
       count(*) FILTER (WHERE order_date > first_date) AS returning_customers
FROM d JOIN f USING (user_id) GROUP BY order_date
"""

ACTIVE_CUSTOMERS_ROLLING_SQL = f"""
WITH a AS (
  SELECT DISTINCT user_id, CAST(order_timestamp AS DATE) AS day FROM ({CURRENT_ORDERS_SQL})
  WHERE status = 'completed' AND user_id IS NOT NULL AND order_timestamp IS NOT NULL
),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS activity_date FROM a),
c AS (
  SELECT activity_date,
         (SELECT count(DISTINCT user_id) FROM a WHERE day = activity_date) AS active_1d,
         (SELECT count(DISTINCT user_id) FROM a WHERE day BETWEEN activity_date - 6 AND activity_date) AS active_7d,
         (SELECT count(DISTINCT user_id) FROM a WHERE day BETWEEN activity_date - 29 AND activity_date) AS active_30d
  FROM d
)
SELECT *, active_1d / nullif(CAST(active_30d AS DOUBLE), 0) AS stickiness FROM c
"""
