"""The demand forecast beats repeating last week and never looks at later changes."""

import pytest
from pyspark.sql import functions as F

from ordersight.plans.changes import apply_order_changes
from ordersight.plans.demand import demand_forecast
from ordersight.sources.schemas import SOURCES
from ordersight.sources.tables import Sources

from .builders import money, ts
from .oracle import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_beats_repeating_last_week(spark, folder):
    src = Sources(spark, data_dir(folder))
    orders = src["food_orders"].dropDuplicates(["order_id"])
    found = demand_forecast(orders, apply_order_changes(orders, src["order_changes"])).cache()
    week_before = orders.groupBy("restaurant_id", F.date_add(F.to_date("order_timestamp"), 7).alias("order_date")).agg(F.count("*").alias("n"))
    error, plain, least = (
        found.join(week_before, ["restaurant_id", "order_date"], "left")
        .agg(
            F.sum(F.abs(F.col("forecast_orders") - F.col("actual_orders"))),
            F.sum(F.abs(F.coalesce("n", F.lit(0)) - F.col("actual_orders"))),
            F.min("forecast_orders"),
        )
        .first()
    )
    assert error < 0.9 * plain and least >= 0
    assert found.count() == 7 * orders.select("restaurant_id").dropna().distinct().count()
    # Without the changes only what came is different.
    forecasts = [
        {(r.restaurant_id, r.order_date, round(r.forecast_orders, 9)) for r in df.collect()}
        for df in (found, demand_forecast(orders, orders))
    ]
    assert forecasts[0] == forecasts[1]


def test_quiet_restaurants_and_no_orders(spark):
    schema = SOURCES["food_orders"].schema
    rows = [(i, 1, r, ts(day) if day else None, "completed", money("1.00"), "ios", 1) for i, r, day in ((1, 7, "2026-03-05"), (2, 8, None), (3, None, "2026-08-10"))]
    orders = spark.createDataFrame([*rows, rows[0]], schema)
    found = demand_forecast(orders, orders).collect()
    assert {r.restaurant_id for r in found} == {7, 8} and len(found) == 14
    assert all(r.forecast_orders is not None and r.actual_orders == 0 for r in found)
    none = spark.createDataFrame([], schema)
    assert demand_forecast(none, none).count() == 0
