"""A/B-test readouts over the wide fact and the experiment tables.

The readouts collapse line grain to orders, orders to users and users to
experiment cells, each step a hash aggregation that combines rows map-side.
Statistics are computed from per-arm sums in one small final aggregation;
nothing is collected to the Spark driver.

The per-user and per-cell readouts (``user_metrics``, ``treatment_effect``)
count only users with a completed order, so they are not an
intention-to-treat estimate; ``intent_to_treat_effect`` gives that one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distributions import chi_square_p_value, student_t_p_value
from ..functions.expr import (
    hash_bucket,
    hours_between,
    micros_between,
    normal_two_sided_p,
    pct,
    ratio,
    round_half_even,
)
from ..operators.percentiles import join_on_groups, nearest_ranks
from ..operators.skew import join_salting_hot_keys, top_keys
from ..sources.schemas import LINE_MONEY
from .assignments import XSELL, first_assignment_per_user, first_exposure_per_user
from .metrics import COMPLETED

CONTROL = "control"
TREATMENT = "treatment"


def assignment_split(fact: DataFrame) -> DataFrame:
    """Users per variant among users present in the fact, with each variant's share (a fraction)."""
    per_variant = (
        fact.filter(F.col("exp_variant").isNotNull())
        .groupBy("exp_variant")
        .agg(F.count_distinct("user_id").alias("assigned_users"))
    )
    return per_variant.select(
        "exp_variant",
        "assigned_users",
        round_half_even(
            ratio(F.col("assigned_users"), F.sum("assigned_users").over(Window.partitionBy())), 4
        ).alias("assignment_share"),
    )


def assignment_split_by_assignments(assignments: DataFrame) -> DataFrame:
    """True split of every experiment from its first assignments, ordering or not."""
    per_variant = (
        first_assignment_per_user(assignments)
        .groupBy("experiment_name", "variant")
        .agg(F.count(F.lit(1)).alias("assigned_users"))
    )
    return per_variant.select(
        "experiment_name",
        "variant",
        "assigned_users",
        round_half_even(
            ratio(
                F.col("assigned_users"),
                F.sum("assigned_users").over(Window.partitionBy("experiment_name")),
            ),
            4,
        ).alias("assignment_share"),
    )


def exposure_rate(fact: DataFrame) -> DataFrame:
    """Per variant: users in the fact and the share exposed before at least one order.

    Lines are first reduced to one row per (variant, user) with the user's
    highest flag, so the distinct counts need no row expansion.
    """
    per_user = (
        fact.filter(F.col("exp_variant").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("exp_variant", "user_id")
        .agg(F.max("is_exp_exposed").alias("exposed"))
    )
    return (
        per_user.groupBy("exp_variant")
        .agg(
            F.count(F.lit(1)).alias("total_assigned_users"),
            F.count_if(F.col("exposed") == 1).alias("exposed_users"),
        )
        .withColumn("exposure_rate_pct", pct("exposed_users", "total_assigned_users"))
    )


def order_summary(fact: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Completed experiment lines collapsed to orders: lines, units and the order's revenue once."""
    keys = ["order_id", "user_id", "exp_variant", "is_exp_exposed", *extra_keys]
    return (
        fact.filter((F.col("status") == F.lit(COMPLETED)) & F.col("exp_variant").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            F.sum("quantity").cast("bigint").alias("total_item_quantity"),
            F.max("order_revenue").alias("order_total_spend"),
        )
    )


def user_metrics(orders: DataFrame, extra_keys: Sequence[str] = (), min_items: int = 2) -> DataFrame:
    """Per user and experiment cell: completed orders, multi-line orders and total spend."""
    keys = ["user_id", "exp_variant", "is_exp_exposed", *extra_keys]
    return orders.groupBy(*keys).agg(
        F.count("order_id").alias("completed_orders"),
        F.count_if(F.col("item_count") >= F.lit(min_items)).alias("multi_item_orders"),
        F.sum("order_total_spend").cast(LINE_MONEY).alias("total_spend"),
    )


def _cell_readout(users: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        users.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("sample_size"),
            F.sum("completed_orders").alias("__orders"),
            F.sum("multi_item_orders").alias("__multi"),
            F.sum("total_spend").alias("__spend"),
            F.count("total_spend").alias("__spenders"),
        )
        .select(
            *keys,
            "sample_size",
            round_half_even(ratio("__orders", "sample_size"), 2).alias("avg_orders_per_user"),
            pct("__multi", "__orders").alias("multi_item_order_pct"),
            round_half_even(ratio("__spend", "__spenders"), 2).alias("avg_revenue_per_user"),
        )
    )


def treatment_effect(users: DataFrame) -> DataFrame:
    """Readout per (variant, exposure) cell; the multi-line rate is pooled over orders."""
    return _cell_readout(users, ["exp_variant", "is_exp_exposed"])


def treatment_effect_by_segment(fact: DataFrame, segment: str = "user_city") -> DataFrame:
    """The treatment-effect readout split by a segment column of the fact.

    With the user's cleaned city a user sits in one segment; with an order
    attribute such as ``restaurant_category`` a user is counted in every
    segment they ordered in.
    """
    users = user_metrics(order_summary(fact, [segment]), [segment])
    return _cell_readout(users, [segment, "exp_variant", "is_exp_exposed"])


def restaurant_cross_sell_effect(fact: DataFrame) -> DataFrame:
    """The cross-sell readout per category of the restaurant ordered from."""
    return treatment_effect_by_segment(fact, "restaurant_category")


def _arm_sums(users: DataFrame, arm: str, prefix: str) -> list[Column]:
    in_arm = F.col("exp_variant") == F.lit(arm)
    return [
        F.count_if(in_arm).alias(f"{prefix}_n"),
        F.sum(F.when(in_arm, F.col("completed_orders"))).alias(f"{prefix}_orders"),
        F.sum(F.when(in_arm, F.col("multi_item_orders"))).alias(f"{prefix}_multi"),
        F.sum(F.when(in_arm, F.col("total_spend"))).alias(f"{prefix}_spend"),
    ]


def experiment_significance(
    users: DataFrame, control: str = CONTROL, treatment: str = TREATMENT, unit: str = "user"
) -> DataFrame:
    """Exposed treatment against exposed control: multi-line rates, revenue lift, z and p.

    A pooled two-proportion z test on the multi-line order rate. With
    ``unit="user"`` the sample sizes are the arms' user counts while the rates
    are pooled over orders (so 35.38% against 80.01% with 822 and 853 users
    gives z = 18.507); with ``unit="order"`` both are over orders, which
    treats one user's orders as independent. All five are null when an arm is
    empty or when no order, or every order, has several lines.
    """
    exposed = users.filter(F.col("is_exp_exposed") == 1)
    sums = exposed.agg(*_arm_sums(exposed, control, "c"), *_arm_sums(exposed, treatment, "t"))
    return _significance(sums, unit).withColumn("p_value", normal_two_sided_p(F.col("z_score")))


def _significance(sums: DataFrame, unit: str = "user", keys: Sequence[str] = ()) -> DataFrame:
    """Rates, revenue lift and z score from the sums of two arms, one test per row."""
    c_rate = F.when(F.col("c_n") > 0, ratio("c_multi", "c_orders"))
    t_rate = F.when(F.col("t_n") > 0, ratio("t_multi", "t_orders"))
    n_c = F.col("c_n") if unit == "user" else F.col("c_orders")
    n_t = F.col("t_n") if unit == "user" else F.col("t_orders")
    staged = sums.select(
        *keys,
        F.col("c_n").alias("control_users"),
        F.col("t_n").alias("treatment_users"),
        c_rate.alias("control_rate"),
        t_rate.alias("treatment_rate"),
        (ratio(ratio("t_spend", "t_n"), ratio("c_spend", "c_n")) - F.lit(1.0)).alias(
            "revenue_lift"
        ),
        n_c.cast("double").alias("__nc"),
        n_t.cast("double").alias("__nt"),
    )
    pool = ratio(
        F.col("__nc") * F.col("control_rate") + F.col("__nt") * F.col("treatment_rate"),
        F.col("__nc") + F.col("__nt"),
    )
    with_pool = staged.withColumn("__pool", pool)
    valid = (
        (F.col("__nc") > 0)
        & (F.col("__nt") > 0)
        & (F.col("__pool") > 0)
        & (F.col("__pool") < 1)
    )
    se = F.sqrt(
        F.col("__pool")
        * (F.lit(1.0) - F.col("__pool"))
        * (F.lit(1.0) / F.col("__nc") + F.lit(1.0) / F.col("__nt"))
    )
    z = F.when(valid, (F.col("treatment_rate") - F.col("control_rate")) / se)
    return with_pool.withColumn("z_score", z).select(
        *keys,
        "control_users",
        "treatment_users",
        *(F.when(valid, F.col(c)).alias(c) for c in ("control_rate", "treatment_rate", "revenue_lift")),
        "z_score",
    )


def aa_test_calibration(users: DataFrame, runs: int = 1000, treatment_share: float = 0.5, critical_z: float = 1.96) -> DataFrame:
    """The significance test on random splits of users who all had the same experience.

    The exposed users of the control arm are split anew in every run, by the hash
    that also assigns real experiments. No split can have an effect, so about one
    in twenty should look significant; more means that the test overstates its
    certainty. Each task adds up its users per run before anything is shuffled.
    A run without a valid test has null results.
    """
    same = users.filter((F.col("exp_variant") == CONTROL) & (F.col("is_exp_exposed") == 1))
    # The few rows per user grow a thousandfold here, so they are spread over all cores first.
    spread = same.repartition(same.sparkSession.sparkContext.defaultParallelism, "user_id")
    split = spread.withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(runs)))).withColumn(
        "exp_variant",
        F.when(hash_bucket(F.concat(F.lit("aa_"), F.col("run").cast("string")), "user_id") < treatment_share, TREATMENT).otherwise(CONTROL),
    )
    sums = split.groupBy("run").agg(*_arm_sums(split, CONTROL, "c"), *_arm_sums(split, TREATMENT, "t"))
    tests = _significance(sums, keys=["run"])
    valid = F.col("z_score").isNotNull() & F.col("revenue_lift").isNotNull()
    every = same.sparkSession.range(1, runs + 1).select(F.col("id").cast("int").alias("run"))
    return every.join(tests, "run", "left").select(
        "run",
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("control_users", "treatment_users")),
        *(F.when(valid, F.col(c)).alias(c) for c in ("revenue_lift", "z_score")),
        F.when(valid, F.abs("z_score") > critical_z).alias("false_positive"),
    )


def _exposed_spend_by_arm(users: DataFrame, control: str, treatment: str) -> DataFrame:
    """Per-arm n, mean and sample variance of exposed users' total spend (one row)."""
    sample = users.filter(
        (F.col("is_exp_exposed") == 1)
        & F.col("total_spend").isNotNull()
        & F.col("exp_variant").isin(control, treatment)
    ).select("exp_variant", F.col("total_spend").cast("double").alias("y"))

    def arm(name: str, p: str) -> list[Column]:
        y = F.when(F.col("exp_variant") == F.lit(name), F.col("y"))
        return [
            F.count(y).alias(f"{p}_n"),
            F.avg(y).alias(f"{p}_m"),
            F.var_samp(y).alias(f"{p}_v"),
        ]

    return sample.agg(*arm(control, "c"), *arm(treatment, "t"))


def revenue_welch_test(
    users: DataFrame, control: str = CONTROL, treatment: str = TREATMENT
) -> DataFrame:
    """Welch two-sample t test on revenue per exposed user, treatment against control."""
    s = _exposed_spend_by_arm(users, control, treatment)
    a = F.col("t_v") / F.col("t_n")
    b = F.col("c_v") / F.col("c_n")
    valid = (F.col("c_n") >= 2) & (F.col("t_n") >= 2) & ((F.col("c_v") > 0) | (F.col("t_v") > 0))
    t_stat = F.when(valid, (F.col("t_m") - F.col("c_m")) / F.sqrt(a + b))
    df = F.when(
        valid,
        (a + b) * (a + b)
        / (a * a / (F.col("t_n") - F.lit(1)) + b * b / (F.col("c_n") - F.lit(1))),
    )
    staged = s.select(
        F.col("c_n").alias("control_n"),
        F.col("t_n").alias("treatment_n"),
        F.col("c_m").alias("control_mean"),
        F.col("t_m").alias("treatment_mean"),
        t_stat.alias("t_stat"),
        df.alias("df"),
    )
    return staged.withColumn("p_value", student_t_p_value(F.col("t_stat"), F.col("df")))


# Two-sided 95% standard normal quantile.
Z_975 = 1.959963984540054


def lift_confidence_interval(
    users: DataFrame, control: str = CONTROL, treatment: str = TREATMENT
) -> DataFrame:
    """95% delta-method interval of the relative revenue-per-user lift (exposed arms)."""
    s = _exposed_spend_by_arm(users, control, treatment)
    valid = (F.col("c_n") >= 2) & (F.col("t_n") >= 2) & (F.col("c_m") != 0) & (F.col("t_m") != 0)
    rel = F.col("t_m") / F.col("c_m")
    se = rel * F.sqrt(
        F.col("t_v") / (F.col("t_n") * F.col("t_m") * F.col("t_m"))
        + F.col("c_v") / (F.col("c_n") * F.col("c_m") * F.col("c_m"))
    )
    staged = s.select(
        F.when(valid, rel - F.lit(1.0)).alias("lift"), F.when(valid, se).alias("se")
    )
    return staged.select(
        "lift",
        "se",
        (F.col("lift") - F.lit(Z_975) * F.col("se")).alias("ci_low"),
        (F.col("lift") + F.lit(Z_975) * F.col("se")).alias("ci_high"),
    )


# Cumulative Poisson(1) probabilities P(K <= k), k = 0..11.
_POISSON1_CDF = [
    0.36787944117144233,
    0.7357588823428847,
    0.9196986029286058,
    0.9810118431238462,
    0.9963401531726563,
    0.9994058151824183,
    0.9999167588507165,
    0.9999897508033253,
    0.9999988747974017,
    0.9999998885745217,
    0.9999999899522336,
    0.9999999991683892,
]


def _poisson1_weight(user_id: Column, replicate: Column, seed: int) -> Column:
    """A Poisson(1) resampling weight, a pure function of (seed, user, replicate)."""
    u = (F.abs(F.xxhash64(F.lit(seed), user_id, replicate)) % F.lit(1 << 53)).cast(
        "double"
    ) / F.lit(float(1 << 53))
    k = F.lit(0)
    for p in _POISSON1_CDF:
        k = k + F.when(u >= F.lit(p), F.lit(1)).otherwise(F.lit(0))
    return k


def bootstrap_lift_interval(
    users: DataFrame,
    replicates: int = 400,
    confidence: float = 0.95,
    seed: int = 7,
    control: str = CONTROL,
    treatment: str = TREATMENT,
) -> DataFrame:
    """Bootstrap interval of the revenue-per-user lift of exposed treatment over exposed control.

    A Poisson bootstrap: every user gets an independent Poisson(1) weight per
    replicate, derived by hashing (seed, user, replicate), so the result is
    repeatable and needs no random state. Each task expands its own users by
    the replicates and immediately sums them per (replicate, arm); only
    ``replicates x 2`` partial sums per task cross the network. The interval
    is the percentile interval of the replicate lifts.
    """
    sample = users.filter(
        (F.col("is_exp_exposed") == 1)
        & F.col("total_spend").isNotNull()
        & F.col("exp_variant").isin(control, treatment)
    ).select("user_id", "exp_variant", F.col("total_spend").cast("double").alias("y"))
    # Replicate 0 is the observed sample (every weight 1): it gives the point estimate.
    reps = sample.select(
        "user_id", "exp_variant", "y", F.explode(F.sequence(F.lit(0), F.lit(replicates))).alias("b")
    ).withColumn(
        "w",
        F.when(F.col("b") == 0, F.lit(1)).otherwise(
            _poisson1_weight(F.col("user_id"), F.col("b"), seed)
        ),
    )
    is_t = F.col("exp_variant") == F.lit(treatment)
    per_rep = reps.groupBy("b").agg(
        F.sum(F.when(is_t, F.col("w") * F.col("y"))).alias("t_sum"),
        F.sum(F.when(is_t, F.col("w"))).alias("t_w"),
        F.sum(F.when(~is_t, F.col("w") * F.col("y"))).alias("c_sum"),
        F.sum(F.when(~is_t, F.col("w"))).alias("c_w"),
    )
    lifts = per_rep.select(
        "b", (ratio(ratio("t_sum", "t_w"), ratio("c_sum", "c_w")) - F.lit(1.0)).alias("lift_b")
    )
    alpha = (1.0 - confidence) / 2.0
    resampled = F.when(F.col("b") > 0, F.col("lift_b"))
    return lifts.agg(
        F.max(F.when(F.col("b") == 0, F.col("lift_b"))).alias("lift"),
        F.count(resampled).alias("replicates"),
        F.stddev_samp(resampled).alias("se"),
        F.percentile_approx(resampled, F.lit(alpha), F.lit(100_000)).alias("ci_low"),
        F.percentile_approx(resampled, F.lit(1.0 - alpha), F.lit(100_000)).alias("ci_high"),
    )


def _completed_orders_by_user(fact: DataFrame) -> DataFrame:
    """One row per completed order: user, time, line count and the order's revenue once."""
    return (
        fact.filter(F.col("status") == F.lit(COMPLETED))
        .groupBy("order_id", "user_id", "order_timestamp")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max("order_revenue").alias("spend"),
        )
    )


def experiment_readout(fact: DataFrame, assignments: DataFrame, exposures: DataFrame) -> DataFrame:
    """The treatment-effect readout for every experiment at once.

    Each experiment uses its own first assignment and first exposure per
    user. Orders meet a user's assignments by ``user_id``; a user is in a
    handful of experiments, so the join multiplies each order by that
    bounded number only.
    """
    orders = _completed_orders_by_user(fact).filter(F.col("user_id").isNotNull())
    # A first assignment without a variant places the user in no arm, as in
    # treatment_effect, so its rows for the cross-sell experiment agree.
    fa = (
        first_assignment_per_user(assignments)
        .filter(F.col("variant").isNotNull())
        .select("experiment_name", "user_id", "variant")
    )
    fe = first_exposure_per_user(exposures).select("experiment_name", "user_id", "first_exposed_at")
    # Both sides are grouped by (experiment, user), so this join needs no
    # shuffle; it leaves a few rows per user, one per experiment.
    arms = fa.join(fe, ["experiment_name", "user_id"], "left")
    per_order = (
        join_salting_hot_keys(
            orders,
            arms,
            "user_id",
            top_keys(orders.select("user_id"), "user_id"),
            spread_by=["order_id"],
            how="inner",
            unique_small=False,
        )
        .withColumn(
            "exposed",
            F.when(
                F.col("first_exposed_at").isNotNull()
                & F.col("order_timestamp").isNotNull()
                & (F.col("first_exposed_at") <= F.col("order_timestamp")),
                F.lit(1),
            ).otherwise(F.lit(0)),
        )
    )
    per_user = per_order.groupBy("experiment_name", "variant", "exposed", "user_id").agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.count_if(F.col("lines") >= 2).alias("multi_item_orders"),
        F.sum("spend").alias("total_spend"),
    )
    return _cell_readout(per_user, ["experiment_name", "variant", "exposed"])


def sample_ratio_mismatch(assignments: DataFrame, alpha: float = 0.001) -> DataFrame:
    """Chi-square goodness-of-fit of each experiment's first assignments to an equal split."""
    per_variant = (
        first_assignment_per_user(assignments)
        .filter(F.col("variant").isNotNull())
        .groupBy("experiment_name", "variant")
        .agg(F.count(F.lit(1)).cast("double").alias("observed"))
    )
    w = Window.partitionBy("experiment_name")
    with_expected = per_variant.withColumn(
        "expected", F.sum("observed").over(w) / F.count(F.lit(1)).over(w)
    )
    per_exp = with_expected.groupBy("experiment_name").agg(
        F.count(F.lit(1)).cast("int").alias("variants"),
        F.sum("observed").cast("bigint").alias("users"),
        F.sum(
            (F.col("observed") - F.col("expected"))
            * (F.col("observed") - F.col("expected"))
            / F.col("expected")
        ).alias("chi_square"),
    )
    p = F.when(
        F.col("variants") > 1,
        chi_square_p_value(F.col("chi_square"), (F.col("variants") - 1).cast("double")),
    )
    return per_exp.withColumn("p_value", p).withColumn(
        "srm_flag", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False))
    )


def experiment_overlap(assignments: DataFrame) -> DataFrame:
    """Users enrolled in two experiments at once, per pair of experiments and variants.

    A self-join on ``user_id`` of first assignments; per user it yields one
    row per pair of the experiments they are in, which the experiment
    catalogue bounds.
    """
    fa = first_assignment_per_user(assignments).filter(F.col("variant").isNotNull())
    a = fa.select(
        "user_id", F.col("experiment_name").alias("experiment_a"), F.col("variant").alias("variant_a")
    )
    b = fa.select(
        "user_id", F.col("experiment_name").alias("experiment_b"), F.col("variant").alias("variant_b")
    )
    return (
        a.join(b, "user_id")
        .filter(F.col("experiment_a") < F.col("experiment_b"))
        .groupBy("experiment_a", "variant_a", "experiment_b", "variant_b")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def guardrail_metrics(fact: DataFrame) -> DataFrame:
    """Cancellation and refund rates and lines per order per variant and exposure cell."""
    per_order = (
        fact.filter(F.col("exp_variant").isNotNull())
        .groupBy("exp_variant", "is_exp_exposed", "order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max((F.col("status") == F.lit("cancelled")).cast("int")).alias("cancelled"),
            F.max((F.col("status") == F.lit("refunded")).cast("int")).alias("refunded"),
        )
    )
    return per_order.groupBy("exp_variant", "is_exp_exposed").agg(
        F.count(F.lit(1)).alias("orders"),
        pct(F.sum("cancelled"), F.count(F.lit(1))).alias("cancelled_pct"),
        pct(F.sum("refunded"), F.count(F.lit(1))).alias("refunded_pct"),
        round_half_even(ratio(F.sum("lines"), F.count(F.lit(1))), 2).alias("avg_lines_per_order"),
    )


def intent_to_treat_effect(
    fact: DataFrame, assignments: DataFrame, experiment: str = XSELL
) -> DataFrame:
    """Effect over every assigned user, exposed or not and ordering or not, per variant."""
    population = first_assignment_per_user(assignments, experiment).select("user_id", "variant")
    per_user = (
        _completed_orders_by_user(fact)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("lines") >= 2).alias("multi"),
            F.sum("spend").alias("spend"),
        )
    )
    joined = population.join(per_user, "user_id", "left")
    agg = joined.groupBy("variant").agg(
        F.count(F.lit(1)).alias("assigned_users"),
        F.count("orders").alias("ordering_users"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("completed_orders"),
        F.coalesce(F.sum("multi"), F.lit(0)).alias("__multi"),
        F.coalesce(F.sum("spend"), F.lit(0)).alias("__spend"),
    )
    return agg.select(
        "variant",
        "assigned_users",
        "ordering_users",
        "completed_orders",
        round_half_even(ratio("completed_orders", "assigned_users"), 4).alias("orders_per_user"),
        round_half_even(ratio("__spend", "assigned_users"), 4).alias("revenue_per_user"),
        round_half_even(ratio("__multi", "completed_orders") * F.lit(100.0), 4).alias(
            "multi_item_order_pct"
        ),
    )


def cuped_adjusted_effect(
    fact: DataFrame,
    assignments: DataFrame,
    experiment: str = XSELL,
    control: str = CONTROL,
    treatment: str = TREATMENT,
) -> DataFrame:
    """Revenue per user in each arm after CUPED adjustment by pre-assignment spend.

    x = spend before the user's assignment, y = spend at or after it. theta
    is estimated over all users of both arms. Everything is derived from
    per-arm moments (count, means, sample variances and covariance), pooled
    across the arms with the parallel-moments formula, so no per-user row
    is ever joined to a global value.
    """
    users = (
        first_assignment_per_user(assignments, experiment)
        .filter(F.col("assigned_at").isNotNull() & F.col("variant").isin(control, treatment))
        .select("user_id", "variant", "assigned_at")
    )
    orders = _completed_orders_by_user(fact).select(
        "order_id",
        "user_id",
        "order_timestamp",
        F.coalesce(F.col("spend"), F.lit(0)).alias("spend"),
    )
    # Orders meet their user's assignment time through a join that salts the
    # most frequent users; the per-user sums are then combined map-side, and
    # only one row per user is joined back to the assigned users.
    timed = join_salting_hot_keys(
        orders,
        users.select("user_id", "assigned_at"),
        "user_id",
        top_keys(orders.select("user_id"), "user_id"),
        spread_by=["order_id"],
        how="inner",
    )
    sums = timed.groupBy("user_id").agg(
        F.sum(
            F.when(F.col("order_timestamp") < F.col("assigned_at"), F.col("spend")).otherwise(0)
        ).alias("__x"),
        F.sum(
            F.when(F.col("order_timestamp") >= F.col("assigned_at"), F.col("spend")).otherwise(0)
        ).alias("__y"),
    )
    per_user = users.join(sums, "user_id", "left").select(
        "user_id",
        "variant",
        F.coalesce(F.col("__x"), F.lit(0)).cast("double").alias("x"),
        F.coalesce(F.col("__y"), F.lit(0)).cast("double").alias("y"),
    )
    arm = per_user.groupBy("variant").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.coalesce(F.var_samp("x"), F.lit(0.0)).alias("vx"),
        F.coalesce(F.var_samp("y"), F.lit(0.0)).alias("vy"),
        F.coalesce(F.covar_samp("x", "y"), F.lit(0.0)).alias("cxy"),
    )
    all_ = Window.partitionBy()
    n = F.col("users").cast("double")
    n_all = F.sum(n).over(all_)
    mx_all = F.sum(n * F.col("mx")).over(all_) / n_all
    my_all = F.sum(n * F.col("my")).over(all_) / n_all
    # Pooled co-moments: within-arm sums plus the between-arm part.
    m2x = F.sum((n - 1) * F.col("vx") + n * (F.col("mx") - F.col("__mx_all")) ** 2).over(all_)
    cxy = F.sum(
        (n - 1) * F.col("cxy")
        + n * (F.col("mx") - F.col("__mx_all")) * (F.col("my") - F.col("__my_all"))
    ).over(all_)
    staged = arm.withColumn("__mx_all", mx_all).withColumn("__my_all", my_all)
    staged = staged.withColumn(
        "theta", F.when(m2x > 0, cxy / m2x).otherwise(F.lit(0.0))
    )
    th = F.col("theta")
    return staged.select(
        "variant",
        "users",
        F.col("my").alias("mean_y"),
        (F.col("my") - th * (F.col("mx") - F.col("__mx_all"))).alias("mean_y_adj"),
        F.when(F.col("users") > 1, F.col("vy")).alias("var_y"),
        F.when(
            F.col("users") > 1, F.col("vy") + th * th * F.col("vx") - F.lit(2.0) * th * F.col("cxy")
        ).alias("var_y_adj"),
        "theta",
    )


def novelty_effect_weekly(fact: DataFrame) -> DataFrame:
    """Multi-line order rate by whole weeks since the user's first exposure, per variant."""
    week_micros = 7 * 86_400_000_000
    per_order = (
        fact.filter(
            (F.col("status") == F.lit(COMPLETED))
            & (F.col("is_exp_exposed") == 1)
            & F.col("exp_variant").isNotNull()
        )
        .groupBy("exp_variant", "user_id", "order_id", "order_timestamp", "exposed_at")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn(
            "weeks_since_exposure",
            F.floor(micros_between("order_timestamp", "exposed_at") / F.lit(float(week_micros))).cast(
                "int"
            ),
        )
    )
    return (
        per_order.groupBy("exp_variant", "weeks_since_exposure")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count(F.lit(1)).alias("completed_orders"),
            F.count_if(F.col("lines") >= 2).alias("__multi"),
        )
        .select(
            "exp_variant",
            "weeks_since_exposure",
            "users",
            "completed_orders",
            pct("__multi", "completed_orders").alias("multi_item_order_pct"),
        )
    )


def experiment_funnel_daily(
    fact: DataFrame, assignments: DataFrame, exposures: DataFrame
) -> DataFrame:
    """Per experiment, variant and day: new assignments, first exposures and ordering.

    A user counts in ``assigned_users`` on the day of their first assignment
    and in ``exposed_users`` on the day of their first exposure (in the
    variant of that first assignment); ``ordering_users``,
    ``completed_orders`` and ``multi_item_orders`` count the day's completed
    orders of assigned users. The three sources are unioned and reduced in
    one aggregation, so no outer join is needed. The orders of the most
    frequent users meet their assignments in several tasks.
    """
    fa = first_assignment_per_user(assignments).filter(F.col("variant").isNotNull())
    arms = fa.select("experiment_name", "user_id", "variant")
    fe = first_exposure_per_user(exposures).filter(F.col("first_exposed_at").isNotNull())
    orders = _completed_orders_by_user(fact).filter(
        F.col("user_id").isNotNull() & F.col("order_timestamp").isNotNull()
    )
    zero = F.lit(0).cast("bigint")

    def shape(df: DataFrame, day: str, assigned, exposed, user, orders_, multi) -> DataFrame:
        return df.select(
            "experiment_name",
            "variant",
            F.to_date(day).alias("day"),
            assigned.cast("bigint").alias("assigned"),
            exposed.cast("bigint").alias("exposed"),
            user.alias("ordering_user"),
            orders_.cast("bigint").alias("orders"),
            multi.cast("bigint").alias("multi"),
        )

    none = F.lit(None).cast("bigint")
    rows = (
        shape(fa.filter(F.col("assigned_at").isNotNull()), "assigned_at", F.lit(1), zero, none, zero, zero)
        .unionByName(
            shape(fe.join(arms, ["experiment_name", "user_id"]), "first_exposed_at", zero, F.lit(1), none, zero, zero)
        )
        .unionByName(
            shape(
                join_salting_hot_keys(
                    orders,
                    arms,
                    "user_id",
                    top_keys(orders.select("user_id"), "user_id"),
                    spread_by=["order_id"],
                    how="inner",
                    unique_small=False,
                ),
                "order_timestamp",
                zero,
                zero,
                F.col("user_id"),
                F.lit(1),
                (F.col("lines") >= 2).cast("int"),
            )
        )
    )
    return rows.groupBy("experiment_name", "variant", "day").agg(
        F.sum("assigned").alias("assigned_users"),
        F.sum("exposed").alias("exposed_users"),
        F.count_distinct("ordering_user").alias("ordering_users"),
        F.sum("orders").alias("completed_orders"),
        F.sum("multi").alias("multi_item_orders"),
    )


def sequential_test_monitoring(
    fact: DataFrame,
    tau: float = 0.05,
    alpha: float = 0.05,
    control: str = CONTROL,
    treatment: str = TREATMENT,
) -> DataFrame:
    """Always-valid p-value of the exposed multi-line rate difference, day by day.

    A mixture sequential probability ratio test (normal mixture with prior
    standard deviation ``tau`` on the rate difference): on each day, with the
    exposed completed orders of both arms accumulated so far, the difference
    of multi-line rates d and its variance V give the likelihood ratio
    sqrt(V / (V + tau^2)) * exp(d^2 tau^2 / (2 V (V + tau^2))). The p-value is
    the running minimum of 1 / ratio, so it can be read every day without
    inflating false positives. Orders are first reduced to one row per day,
    so the running window spans days, not orders.
    """
    per_order = (
        fact.filter(
            (F.col("status") == F.lit(COMPLETED))
            & (F.col("is_exp_exposed") == 1)
            & F.col("exp_variant").isin(control, treatment)
            & F.col("order_timestamp").isNotNull()
        )
        .groupBy("order_id", "exp_variant", F.to_date("order_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    is_t = F.col("exp_variant") == F.lit(treatment)
    multi = (F.col("lines") >= 2).cast("long")
    daily = per_order.groupBy("day").agg(
        F.count_if(~is_t).alias("c_day"),
        F.sum(F.when(~is_t, multi).otherwise(0)).alias("cm_day"),
        F.count_if(is_t).alias("t_day"),
        F.sum(F.when(is_t, multi).otherwise(0)).alias("tm_day"),
    )
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.select(
        "day",
        F.sum("c_day").over(upto).alias("control_orders"),
        F.sum("cm_day").over(upto).alias("__cm"),
        F.sum("t_day").over(upto).alias("treatment_orders"),
        F.sum("tm_day").over(upto).alias("__tm"),
    )
    pc = ratio("__cm", "control_orders")
    pt = ratio("__tm", "treatment_orders")
    staged = cum.withColumns({"control_rate": pc, "treatment_rate": pt})
    var = ratio(
        F.col("treatment_rate") * (F.lit(1.0) - F.col("treatment_rate")), F.col("treatment_orders")
    ) + ratio(F.col("control_rate") * (F.lit(1.0) - F.col("control_rate")), F.col("control_orders"))
    t2 = F.lit(tau * tau)
    diff = F.col("treatment_rate") - F.col("control_rate")
    staged = staged.withColumns({"rate_difference": diff, "__v": var})
    log_lr = F.lit(0.5) * F.log(F.col("__v") / (F.col("__v") + t2)) + (
        F.col("rate_difference") * F.col("rate_difference") * t2
    ) / (F.lit(2.0) * F.col("__v") * (F.col("__v") + t2))
    p_day = F.when(F.col("__v") > 0, F.least(F.lit(1.0), F.exp(-log_lr))).otherwise(F.lit(1.0))
    with_p = staged.withColumn("__p", p_day).withColumn(
        "always_valid_p", F.min("__p").over(upto)
    )
    return with_p.select(
        "day",
        "control_orders",
        "treatment_orders",
        "control_rate",
        "treatment_rate",
        "rate_difference",
        "always_valid_p",
        (F.col("always_valid_p") < F.lit(alpha)).alias("significant"),
    )


def time_to_exposure(assignments: DataFrame, exposures: DataFrame) -> DataFrame:
    """Hours from assignment to first exposure, per experiment and variant."""
    fa = first_assignment_per_user(assignments).filter(F.col("assigned_at").isNotNull())
    fe = first_exposure_per_user(exposures)
    hours = (
        fa.join(fe, ["experiment_name", "user_id"], "left")
        .select(
            "experiment_name",
            "variant",
            hours_between("first_exposed_at", "assigned_at").alias("hours"),
        )
    )
    arm = ["experiment_name", "variant"]
    counts = hours.groupBy(*arm, "hours").agg(F.count(F.lit(1)).alias("n"))

    def users(where: Column) -> Column:
        return F.sum(F.when(where, F.col("n")).otherwise(0))

    per_arm = counts.groupBy(*arm).agg(
        F.sum("n").alias("assigned_users"),
        users(F.col("hours").isNotNull()).alias("exposed_users"),
        users(F.col("hours") < 0).alias("exposed_before_assignment"),
    )
    ranks = nearest_ranks(counts, arm, "hours", {"median_hours": 0.5, "p90_hours": 0.9}, [24, 1 / 60])
    return join_on_groups(per_arm, ranks, arm, "left")


# Reference SQL (DuckDB) for the readouts above; fact-based ones read the CTE ``fct``.
def _r(expr: str, places: int = 2) -> str:
    return f"(round_even(({expr}) * {10**places}.0, 0) / {10**places}.0)"


def _pct_sql(num: str, den: str) -> str:
    return _r(f"CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0) * 100")


ASSIGNMENT_SPLIT_SQL = f"""
SELECT exp_variant, assigned_users,
       {_r('CAST(assigned_users AS DOUBLE) / sum(assigned_users) OVER ()', 4)} AS assignment_share
FROM (SELECT exp_variant, count(DISTINCT user_id) AS assigned_users FROM fct
      WHERE exp_variant IS NOT NULL GROUP BY exp_variant)
"""

EXPOSURE_RATE_SQL = f"""
SELECT exp_variant, total_assigned_users, exposed_users,
       {_pct_sql('exposed_users', 'total_assigned_users')} AS exposure_rate_pct
FROM (SELECT exp_variant, count(DISTINCT user_id) AS total_assigned_users,
             count(DISTINCT user_id) FILTER (WHERE is_exp_exposed = 1) AS exposed_users
      FROM fct WHERE exp_variant IS NOT NULL GROUP BY exp_variant)
"""

_ORDER_SUMMARY_BODY = """
SELECT order_id, user_id, exp_variant, is_exp_exposed, count(*) AS item_count,
       CAST(sum(quantity) AS BIGINT) AS total_item_quantity, max(order_revenue) AS order_total_spend
FROM fct WHERE status = 'completed' AND exp_variant IS NOT NULL
GROUP BY order_id, user_id, exp_variant, is_exp_exposed
"""

_USER_METRICS_BODY = """
SELECT user_id, exp_variant, is_exp_exposed, count(order_id) AS completed_orders,
       count(*) FILTER (WHERE item_count >= 2) AS multi_item_orders,
       CAST(sum(order_total_spend) AS DECIMAL(18,2)) AS total_spend
FROM os GROUP BY user_id, exp_variant, is_exp_exposed
"""

ORDER_SUMMARY_SQL = _ORDER_SUMMARY_BODY

USER_METRICS_SQL = f"WITH os AS ({_ORDER_SUMMARY_BODY})\n{_USER_METRICS_BODY}"

_CELL_SELECT = f"""count(*) AS sample_size,
       {_r('CAST(sum(completed_orders) AS DOUBLE) / count(*)')} AS avg_orders_per_user,
       {_pct_sql('sum(multi_item_orders)', 'sum(completed_orders)')} AS multi_item_order_pct,
       {_r('CAST(sum(total_spend) AS DOUBLE) / nullif(count(total_spend), 0)')} AS avg_revenue_per_user"""

TREATMENT_EFFECT_SQL = f"""
WITH os AS ({_ORDER_SUMMARY_BODY}), um AS ({_USER_METRICS_BODY})
SELECT exp_variant, is_exp_exposed, {_CELL_SELECT}
FROM um GROUP BY exp_variant, is_exp_exposed
"""

def _segment_readout_sql(segment: str) -> str:
    return f"""
WITH um AS (
  SELECT {segment}, user_id, exp_variant, is_exp_exposed, count(*) AS completed_orders,
         count(*) FILTER (WHERE item_count >= 2) AS multi_item_orders, sum(spend) AS total_spend
  FROM (SELECT {segment}, order_id, user_id, exp_variant, is_exp_exposed, count(*) AS item_count,
               max(order_revenue) AS spend
        FROM fct WHERE status = 'completed' AND exp_variant IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)
SELECT {segment}, exp_variant, is_exp_exposed, {_CELL_SELECT}
FROM um GROUP BY {segment}, exp_variant, is_exp_exposed
"""


TREATMENT_EFFECT_BY_SEGMENT_SQL = _segment_readout_sql("user_city")

RESTAURANT_CROSS_SELL_EFFECT_SQL = _segment_readout_sql("restaurant_category")

GUARDRAIL_METRICS_SQL = f"""
SELECT exp_variant, is_exp_exposed, count(DISTINCT order_id) AS orders,
       {_pct_sql("count(DISTINCT order_id) FILTER (WHERE status = 'cancelled')", 'count(DISTINCT order_id)')} AS cancelled_pct,
       {_pct_sql("count(DISTINCT order_id) FILTER (WHERE status = 'refunded')", 'count(DISTINCT order_id)')} AS refunded_pct,
       {_r('CAST(count(*) AS DOUBLE) / count(DISTINCT order_id)')} AS avg_lines_per_order
FROM fct WHERE exp_variant IS NOT NULL GROUP BY exp_variant, is_exp_exposed
"""

NOVELTY_EFFECT_WEEKLY_SQL = f"""
SELECT exp_variant, weeks_since_exposure, count(DISTINCT user_id) AS users, count(*) AS completed_orders,
       {_pct_sql('count(*) FILTER (WHERE lines >= 2)', 'count(*)')} AS multi_item_order_pct
FROM (
  SELECT exp_variant, user_id, order_id, count(*) AS lines,
         CAST(floor(date_diff('microsecond', exposed_at, order_timestamp) / 604800000000.0) AS INTEGER) AS weeks_since_exposure
  FROM fct WHERE status = 'completed' AND is_exp_exposed = 1 AND exp_variant IS NOT NULL
  GROUP BY exp_variant, user_id, order_id, order_timestamp, exposed_at
) GROUP BY exp_variant, weeks_since_exposure
"""

_FIRST_ASSIGNMENT = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_name, user_id
                               ORDER BY assigned_at ASC NULLS LAST, assignment_id) AS rn
  FROM experiment_assignments WHERE user_id IS NOT NULL AND experiment_name IS NOT NULL
) WHERE rn = 1
"""

ASSIGNMENT_SPLIT_BY_ASSIGNMENTS_SQL = f"""
WITH fa AS ({_FIRST_ASSIGNMENT})
SELECT experiment_name, variant, count(*) AS assigned_users,
       {_r('CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY experiment_name)', 4)} AS assignment_share
FROM fa GROUP BY experiment_name, variant
"""

EXPERIMENT_OVERLAP_SQL = f"""
WITH fa AS ({_FIRST_ASSIGNMENT})
SELECT a.experiment_name AS experiment_a, a.variant AS variant_a,
       b.experiment_name AS experiment_b, b.variant AS variant_b, count(*) AS users
FROM fa a JOIN fa b ON a.user_id = b.user_id AND a.experiment_name < b.experiment_name
WHERE a.variant IS NOT NULL AND b.variant IS NOT NULL
GROUP BY ALL
"""

TIME_TO_EXPOSURE_SQL = f"""
WITH fa AS ({_FIRST_ASSIGNMENT}),
fe AS (SELECT experiment_name, user_id, min(exposed_at) AS first_exposed_at FROM experiment_exposures
       WHERE user_id IS NOT NULL AND experiment_name IS NOT NULL GROUP BY ALL),
h AS (SELECT fa.experiment_name, fa.variant,
             date_diff('microsecond', fa.assigned_at, fe.first_exposed_at) / 3600000000.0 AS hours
      FROM fa LEFT JOIN fe ON fa.experiment_name = fe.experiment_name AND fa.user_id = fe.user_id
      WHERE fa.assigned_at IS NOT NULL)
SELECT experiment_name, variant, count(*) AS assigned_users, count(hours) AS exposed_users,
       count(*) FILTER (WHERE hours < 0) AS exposed_before_assignment,
       CAST(quantile_disc(hours, 0.5) AS DOUBLE) AS median_hours,
       CAST(quantile_disc(hours, 0.9) AS DOUBLE) AS p90_hours
FROM h GROUP BY experiment_name, variant
"""

EXPERIMENT_READOUT_SQL = f"""
WITH fa AS ({_FIRST_ASSIGNMENT}),
fe AS (SELECT experiment_name, user_id, min(exposed_at) AS first_exposed_at FROM experiment_exposures
       WHERE user_id IS NOT NULL AND experiment_name IS NOT NULL GROUP BY ALL),
o AS (SELECT order_id, user_id, order_timestamp, count(*) AS lines, max(order_revenue) AS spend
      FROM fct WHERE status = 'completed' AND user_id IS NOT NULL GROUP BY ALL),
po AS (SELECT fa.experiment_name, fa.variant, o.user_id, o.lines, o.spend,
              CASE WHEN fe.first_exposed_at <= o.order_timestamp THEN 1 ELSE 0 END AS exposed
       FROM o JOIN fa ON o.user_id = fa.user_id AND fa.variant IS NOT NULL
       LEFT JOIN fe ON fe.experiment_name = fa.experiment_name AND fe.user_id = o.user_id),
um AS (SELECT experiment_name, variant, exposed, user_id, count(*) AS completed_orders,
              count(*) FILTER (WHERE lines >= 2) AS multi_item_orders, sum(spend) AS total_spend
       FROM po GROUP BY ALL)
SELECT experiment_name, variant, exposed, {_CELL_SELECT}
FROM um GROUP BY experiment_name, variant, exposed
"""

EXPERIMENT_FUNNEL_DAILY_SQL = f"""
WITH fa AS ({_FIRST_ASSIGNMENT}),
arms AS (SELECT experiment_name, user_id, variant FROM fa WHERE variant IS NOT NULL),
fe AS (SELECT experiment_name, user_id, min(exposed_at) AS first_exposed_at FROM experiment_exposures
       WHERE user_id IS NOT NULL AND experiment_name IS NOT NULL GROUP BY ALL),
o AS (SELECT order_id, user_id, order_timestamp, count(*) AS lines FROM fct
      WHERE status = 'completed' AND user_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY ALL),
a AS (SELECT experiment_name, variant, CAST(assigned_at AS DATE) AS day, count(*) AS n FROM fa
      WHERE variant IS NOT NULL AND assigned_at IS NOT NULL GROUP BY ALL),
e AS (SELECT arms.experiment_name, arms.variant, CAST(fe.first_exposed_at AS DATE) AS day, count(*) AS n
      FROM fe JOIN arms ON fe.experiment_name = arms.experiment_name AND fe.user_id = arms.user_id
      WHERE fe.first_exposed_at IS NOT NULL GROUP BY ALL),
d AS (SELECT arms.experiment_name, arms.variant, CAST(o.order_timestamp AS DATE) AS day,
             count(DISTINCT o.user_id) AS users, count(*) AS orders, count(*) FILTER (WHERE o.lines >= 2) AS multi
      FROM o JOIN arms ON o.user_id = arms.user_id GROUP BY ALL),
k AS (SELECT experiment_name, variant, day FROM a UNION SELECT experiment_name, variant, day FROM e
      UNION SELECT experiment_name, variant, day FROM d)
SELECT k.experiment_name, k.variant, k.day, coalesce(a.n, 0) AS assigned_users, coalesce(e.n, 0) AS exposed_users,
       coalesce(d.users, 0) AS ordering_users, coalesce(d.orders, 0) AS completed_orders,
       coalesce(d.multi, 0) AS multi_item_orders
FROM k
LEFT JOIN a ON a.experiment_name = k.experiment_name AND a.variant = k.variant AND a.day = k.day
LEFT JOIN e ON e.experiment_name = k.experiment_name AND e.variant = k.variant AND e.day = k.day
LEFT JOIN d ON d.experiment_name = k.experiment_name AND d.variant = k.variant AND d.day = k.day
"""

SEQUENTIAL_TEST_MONITORING_SQL = """
WITH o AS (
  SELECT order_id, exp_variant, CAST(order_timestamp AS DATE) AS day, count(*) AS lines FROM fct
  WHERE status = 'completed' AND is_exp_exposed = 1 AND exp_variant IN ('control', 'treatment')
    AND order_timestamp IS NOT NULL
  GROUP BY ALL
),
d AS (
  SELECT day,
         count(*) FILTER (WHERE exp_variant = 'control') AS c, count(*) FILTER (WHERE exp_variant = 'control' AND lines >= 2) AS cm,
         count(*) FILTER (WHERE exp_variant = 'treatment') AS t, count(*) FILTER (WHERE exp_variant = 'treatment' AND lines >= 2) AS tm
  FROM o GROUP BY day
),
c AS (
  SELECT day, sum(c) OVER w AS control_orders, sum(cm) OVER w AS cm, sum(t) OVER w AS treatment_orders, sum(tm) OVER w AS tm
  FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
r AS (
  SELECT *, CAST(cm AS DOUBLE) / nullif(control_orders, 0) AS control_rate,
            CAST(tm AS DOUBLE) / nullif(treatment_orders, 0) AS treatment_rate FROM c
),
v AS (
  SELECT *, treatment_rate - control_rate AS rate_difference,
         treatment_rate * (1 - treatment_rate) / nullif(treatment_orders, 0)
           + control_rate * (1 - control_rate) / nullif(control_orders, 0) AS var FROM r
),
p AS (
  SELECT *, CASE WHEN var > 0 THEN least(1.0, exp(-(0.5 * ln(var / (var + 0.0025))
              + rate_difference * rate_difference * 0.0025 / (2 * var * (var + 0.0025))))) ELSE 1.0 END AS p_day
  FROM v
)
SELECT day, control_orders, treatment_orders, control_rate, treatment_rate, rate_difference,
       min(p_day) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS always_valid_p,
       min(p_day) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) < 0.05 AS significant
FROM p
"""

INTENT_TO_TREAT_EFFECT_SQL = f"""
WITH fa AS ({_FIRST_ASSIGNMENT}),
o AS (SELECT order_id, user_id, count(*) AS lines, max(order_revenue) AS spend
      FROM fct WHERE status = 'completed' AND user_id IS NOT NULL GROUP BY order_id, user_id, order_timestamp),
u AS (SELECT user_id, count(*) AS orders, count(*) FILTER (WHERE lines >= 2) AS multi,
             coalesce(sum(spend), 0) AS spend FROM o GROUP BY user_id),
j AS (SELECT fa.variant, u.* EXCLUDE (user_id) FROM fa LEFT JOIN u ON fa.user_id = u.user_id
      WHERE fa.experiment_name = 'xsell_reco_v1'),
g AS (SELECT variant, count(*) AS assigned_users, count(orders) AS ordering_users,
             CAST(coalesce(sum(orders), 0) AS BIGINT) AS completed_orders,
             coalesce(sum(multi), 0) AS multi, coalesce(sum(spend), 0) AS spend FROM j GROUP BY variant)
SELECT variant, assigned_users, ordering_users, completed_orders,
       {_r('CAST(completed_orders AS DOUBLE) / assigned_users', 4)} AS orders_per_user,
       {_r('CAST(spend AS DOUBLE) / assigned_users', 4)} AS revenue_per_user,
       {_r('CAST(multi AS DOUBLE) / nullif(completed_orders, 0) * 100', 4)} AS multi_item_order_pct
FROM g
"""

AA_TEST_CALIBRATION_SQL = f"""
WITH u AS (SELECT * FROM ({USER_METRICS_SQL}) WHERE exp_variant = 'control' AND is_exp_exposed = 1),
r AS (SELECT CAST(unnest(range(1, 1001)) AS INTEGER) AS run),
s AS (SELECT run, completed_orders AS o, multi_item_orders AS m, total_spend AS y,
             CAST('0x' || substr(md5('aa_' || run || ':' || user_id), 1, 8) AS BIGINT) / 4294967296.0 < 0.5 AS t FROM r, u),
a AS (SELECT run, count(*) FILTER (NOT t) AS cn, count(*) FILTER (t) AS tn,
             sum(m) FILTER (NOT t) / nullif(CAST(sum(o) FILTER (NOT t) AS DOUBLE), 0) AS cr,
             sum(m) FILTER (t) / nullif(CAST(sum(o) FILTER (t) AS DOUBLE), 0) AS tr,
             CAST(sum(y) FILTER (NOT t) AS DOUBLE) AS cy, CAST(sum(y) FILTER (t) AS DOUBLE) AS ty FROM s GROUP BY run),
p AS (SELECT *, (cn * cr + tn * tr) / (cn + tn) AS pool FROM a),
z AS (SELECT run, cn, tn, CASE WHEN cn > 0 AND tn > 0 AND pool > 0 AND pool < 1 AND cy <> 0 THEN (ty / tn) / (cy / cn) - 1 END AS lift,
             (tr - cr) / sqrt(CASE WHEN pool > 0 AND pool < 1 THEN pool * (1 - pool) * (1.0 / cn + 1.0 / tn) END) AS z FROM p)
SELECT run, coalesce(cn, 0) AS control_users, coalesce(tn, 0) AS treatment_users, lift AS revenue_lift,
       CASE WHEN lift IS NOT NULL THEN z END AS z_score, CASE WHEN lift IS NOT NULL THEN abs(z) > 1.96 END AS false_positive
FROM r LEFT JOIN z USING (run)
"""
