"""Results stay exact when one user and one product hold a third of all rows.

Broadcast joins are switched off and the skew thresholds lowered, so the
joins run as sort-merge joins whose skewed partitions adaptive execution
splits.
"""

import tempfile

import pytest
from pyspark.sql import functions as F

from ordersight import jobs
from ordersight.plans import customers, experiments, marts, metrics
from ordersight.sources.schemas import SOURCES
from ordersight.sources.tables import Sources

from .oracle import assert_same, data_dir, run_sql


@pytest.fixture(scope="module")
def skewed(spark):
    src = Sources(spark, data_dir("sf0.01"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    hot_user = src["users"].agg(F.min("user_id")).first()[0]
    hot_product = src["products"].agg(F.min("product_id")).first()[0]
    for name in SOURCES:
        df = src[name]
        if name == "food_orders":
            df = df.withColumn(
                "user_id", F.when(F.col("order_id") % 3 == 0, F.lit(hot_user)).otherwise(F.col("user_id"))
            )
        if name == "order_items":
            df = df.withColumn(
                "product_id",
                F.when(F.col("item_id") % 3 == 0, F.lit(hot_product)).otherwise(F.col("product_id")),
            )
        df.write.parquet(f"{folder}/{name}.parquet")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield folder
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


CASES = {
    "fct_order_items": marts.FCT_ORDER_ITEMS_SQL,
    "top_products": marts.with_fact(metrics.TOP_PRODUCTS_SQL),
    "treatment_effect": marts.with_fact(experiments.TREATMENT_EFFECT_SQL),
    "experiment_readout": marts.with_fact(experiments.EXPERIMENT_READOUT_SQL),
    "reorder_interval": marts.with_fact(customers.REORDER_INTERVAL_SQL),
    "new_vs_returning_daily": marts.with_fact(customers.NEW_VS_RETURNING_DAILY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_exact_under_skew(spark, skewed, name):
    assert_same(getattr(jobs, name)(spark, skewed), run_sql(skewed, CASES[name]))


def test_the_fact_merges_orders_and_changes_once(spark, odd_dir):
    plan = marts.fct_order_items(Sources(spark, odd_dir))._jdf.queryExecution().optimizedPlan().toString()
    # One repartition for the lines and one for the merged orders.
    assert plan.count("RepartitionByExpression [order_id") == 2
