"""Experiment units: which variant a user is in and when they first saw the feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import hash_bucket
from ..operators.dedup import earliest_first, pick_per_key
from ..operators.skew import join_salting_hot_keys, top_keys
from .changes import CURRENT_ORDERS_SQL

XSELL = "xsell_reco_v1"


def first_assignment_per_user(assignments: DataFrame, experiment: str | None = None) -> DataFrame:
    """The assignment that counts: the earliest per (experiment, user).

    NULL ``assigned_at`` ranks after every time; ties go to the lowest
    ``assignment_id``. ``assignments`` counts the rows of the pair. With
    ``experiment`` the table is filtered first and grouped by user alone, so
    the result comes out hash-partitioned by ``user_id`` for the joins that
    follow.
    """
    valid = assignments.filter(F.col("user_id").isNotNull() & F.col("experiment_name").isNotNull())
    keys = ["experiment_name", "user_id"]
    if experiment is not None:
        valid = valid.filter(F.col("experiment_name") == F.lit(experiment))
        keys = ["user_id"]
    picked = pick_per_key(
        valid,
        keys,
        rank=[*earliest_first(F.col("assigned_at")), -F.col("assignment_id")],
        columns=["assignment_id", "variant", "assigned_at"],
        count_as="assignments",
    )
    if experiment is not None:
        picked = picked.withColumn("experiment_name", F.lit(experiment))
    return picked.select(
        "experiment_name", "user_id", "assignment_id", "variant", "assigned_at", "assignments"
    )


def first_exposure_per_user(exposures: DataFrame, experiment: str | None = None) -> DataFrame:
    """One row per (experiment, user) seen at least once: first view time and view count.

    Views logged twice and views with no time still count in ``exposures``;
    arrival order does not matter.
    """
    valid = exposures.filter(F.col("user_id").isNotNull() & F.col("experiment_name").isNotNull())
    keys = ["experiment_name", "user_id"]
    if experiment is not None:
        valid = valid.filter(F.col("experiment_name") == F.lit(experiment))
        keys = ["user_id"]
    out = valid.groupBy(*keys).agg(
        F.min("exposed_at").alias("first_exposed_at"),
        F.count(F.lit(1)).alias("exposures"),
    )
    if experiment is not None:
        out = out.withColumn("experiment_name", F.lit(experiment))
    return out.select("experiment_name", "user_id", "first_exposed_at", "exposures")


def conflicting_assignments(assignments: DataFrame) -> DataFrame:
    """Users placed in more than one variant of the same experiment.

    The distinct variants of a pair are bounded by the experiment's arms, so
    collecting them into a set per pair stays small.
    """
    valid = assignments.filter(
        F.col("user_id").isNotNull()
        & F.col("experiment_name").isNotNull()
        & F.col("variant").isNotNull()
    )
    return (
        valid.groupBy("experiment_name", "user_id")
        .agg(
            F.array_sort(F.collect_set("variant")).alias("variants"),
            F.count(F.lit(1)).alias("assignments"),
        )
        .filter(F.size("variants") >= 2)
    )


def user_experiment_state(
    assignments: DataFrame,
    exposures: DataFrame,
    experiment: str = XSELL,
    users: DataFrame | None = None,
) -> DataFrame:
    """Per user of one experiment: variant, assignment time and first exposure time.

    With ``users`` (already cleaned: user_id, clean_city, acquisition_channel)
    the user's city and channel are added. All inputs are unioned and reduced
    in one aggregation on ``user_id``, so the three sources cost a single
    shuffle, combined map-side, and the result comes out hash-partitioned by
    ``user_id``. Repeated assignments or views can never multiply orders
    downstream.
    """
    def shape(df: DataFrame, **cols) -> DataFrame:
        names = ["clean_city", "acquisition_channel", "rank_a", "rank_b", "rank_c",
                 "variant", "assigned_at", "exposed_at"]
        types = ["string", "string", "int", "bigint", "bigint", "string", "timestamp_ntz", "timestamp_ntz"]
        return df.select(
            "user_id",
            *[(cols[n] if n in cols else F.lit(None)).cast(t).alias(n) for n, t in zip(names, types)],
        )

    valid = F.col("user_id").isNotNull() & (F.col("experiment_name") == F.lit(experiment))
    first_rank = earliest_first(F.col("assigned_at"))
    parts = [
        shape(
            assignments.filter(valid),
            rank_a=first_rank[0],
            rank_b=first_rank[1],
            rank_c=-F.col("assignment_id"),
            variant=F.col("variant"),
            assigned_at=F.col("assigned_at"),
        ),
        shape(exposures.filter(valid), exposed_at=F.col("exposed_at")),
    ]
    if users is not None:
        parts.append(
            shape(
                users.filter(F.col("user_id").isNotNull()),
                clean_city=F.col("clean_city"),
                acquisition_channel=F.col("acquisition_channel"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    is_assignment = F.col("rank_a").isNotNull()
    best = F.max(
        F.when(
            is_assignment,
            F.struct("rank_a", "rank_b", "rank_c", "variant", "assigned_at"),
        )
    )
    out = rows.groupBy("user_id").agg(
        best.alias("__first"),
        F.min("exposed_at").alias("exposed_at"),
        F.max("clean_city").alias("user_city"),
        F.max("acquisition_channel").alias("acquisition_channel"),
    )
    cols = [
        "user_id",
        F.col("__first.variant").alias("exp_variant"),
        F.col("__first.assigned_at").alias("assigned_at"),
        "exposed_at",
    ]
    if users is not None:
        cols += ["user_city", "acquisition_channel"]
    return out.select(*cols)


def exposed_flag(exposed_at: str = "exposed_at", ts: str = "order_timestamp") -> F.Column:
    """1 when the first exposure happened at or before the order, else 0."""
    e, t = F.col(exposed_at), F.col(ts)
    return F.when(e.isNotNull() & t.isNotNull() & (e <= t), F.lit(1)).otherwise(F.lit(0))


def attribute_exposure(
    current_orders: DataFrame,
    assignments: DataFrame,
    exposures: DataFrame,
    experiment: str = XSELL,
) -> DataFrame:
    """Every current order with its user's variant and exposure state.

    Exposure is decided per order and ignores the variant and the assignment
    time, so control users can be exposed too.
    """
    state = user_experiment_state(assignments, exposures, experiment)
    orders = current_orders.select("order_id", "user_id", "order_timestamp")
    joined = join_salting_hot_keys(
        orders, state, "user_id", top_keys(orders.select("user_id"), "user_id"), spread_by=["order_id"]
    )
    return (
        joined
        .select(
            "order_id",
            "user_id",
            "order_timestamp",
            "exp_variant",
            "assigned_at",
            "exposed_at",
            exposed_flag().alias("is_exp_exposed"),
        )
    )


def assign_variants(
    users: DataFrame,
    experiment: str = XSELL,
    treatment_share: float = 0.5,
    assigned_at: str = "2026-04-01 00:00:00",
) -> DataFrame:
    """Repeatable assignment of every user by hashing experiment name and user id.

    A user's bucket depends only on the experiment and their own id, so the
    split never changes when users are added or the job is rerun.
    """
    bucket = hash_bucket(F.lit(experiment), F.col("user_id"))
    return (
        users.select("user_id")
        .filter(F.col("user_id").isNotNull())
        .dropDuplicates(["user_id"])
        .select(
            "user_id",
            F.lit(experiment).alias("experiment_name"),
            F.when(bucket < F.lit(treatment_share), F.lit("treatment"))
            .otherwise(F.lit("control"))
            .alias("variant"),
            F.lit(assigned_at).cast("timestamp_ntz").alias("assigned_at"),
            bucket.alias("bucket"),
        )
    )


# Reference SQL (DuckDB): earliest assignment and first exposure per (experiment, user).
FIRST_ASSIGNMENT_PER_USER_SQL = """
SELECT experiment_name, user_id, assignment_id, variant, assigned_at, assignments
FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_name, user_id
                               ORDER BY assigned_at ASC NULLS LAST, assignment_id ASC) AS rn,
            count(*) OVER (PARTITION BY experiment_name, user_id) AS assignments
  FROM experiment_assignments
  WHERE user_id IS NOT NULL AND experiment_name IS NOT NULL
) WHERE rn = 1
"""

FIRST_EXPOSURE_PER_USER_SQL = """
SELECT experiment_name, user_id, min(exposed_at) AS first_exposed_at, count(*) AS exposures
FROM experiment_exposures
WHERE user_id IS NOT NULL AND experiment_name IS NOT NULL
GROUP BY experiment_name, user_id
"""

CONFLICTING_ASSIGNMENTS_SQL = """
SELECT experiment_name, user_id, list_sort(list(DISTINCT variant)) AS variants, count(*) AS assignments
FROM experiment_assignments
WHERE user_id IS NOT NULL AND experiment_name IS NOT NULL AND variant IS NOT NULL
GROUP BY experiment_name, user_id
HAVING count(DISTINCT variant) >= 2
"""

ATTRIBUTE_EXPOSURE_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
fa AS (
  SELECT user_id, variant, assigned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY assigned_at ASC NULLS LAST, assignment_id) AS rn
    FROM experiment_assignments WHERE experiment_name = 'xsell_reco_v1' AND user_id IS NOT NULL
  ) WHERE rn = 1
),
fe AS (SELECT user_id, min(exposed_at) AS exposed_at FROM experiment_exposures
       WHERE experiment_name = 'xsell_reco_v1' AND user_id IS NOT NULL GROUP BY user_id)
SELECT o.order_id, o.user_id, o.order_timestamp, fa.variant AS exp_variant, fa.assigned_at, fe.exposed_at,
       CASE WHEN fe.exposed_at <= o.order_timestamp THEN 1 ELSE 0 END AS is_exp_exposed
FROM cur o LEFT JOIN fa ON o.user_id = fa.user_id LEFT JOIN fe ON o.user_id = fe.user_id
"""

ASSIGN_VARIANTS_SQL = """
SELECT user_id, 'xsell_reco_v1' AS experiment_name,
       CASE WHEN bucket < 0.5 THEN 'treatment' ELSE 'control' END AS variant,
       TIMESTAMP '2026-04-01 00:00:00' AS assigned_at, bucket
FROM (
  SELECT DISTINCT user_id,
         CAST(('0x' || substr(md5('xsell_reco_v1:' || CAST(user_id AS VARCHAR)), 1, 8)) AS BIGINT)
           / 4294967296.0 AS bucket
  FROM users
)
"""
