"""Forecasting how many orders each restaurant will get."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import distinct_by_key
from .changes import COPIED_AT

LEARNT_DAYS = 28
HALF_LIFE_DAYS = 3.0


def day_factors(totals: dict[dt.date, int], start: dt.date, days: int) -> dict[dt.date, float]:
    """How the coming days compare with an average day of ``totals``, by weekday and by the latest level.

    Recent days count most for the level: half as much for every ``HALF_LIFE_DAYS`` back.
    """
    mean = sum(totals.values()) / LEARNT_DAYS
    if not mean:
        return {start + dt.timedelta(i): 0.0 for i in range(days)}
    same_day = defaultdict(list)
    for day, n in totals.items():
        same_day[day.weekday()].append(n / mean)
    usual = {w: sum(n) / (LEARNT_DAYS / 7) for w, n in same_day.items()}
    weight = {day: 0.5 ** ((start - day).days / HALF_LIFE_DAYS) for day in totals}
    expected = sum(weight[day] * usual[day.weekday()] * mean for day in totals)
    level = sum(weight[day] * n for day, n in totals.items()) / expected
    coming = [start + dt.timedelta(i) for i in range(days)]
    return {day: level * usual.get(day.weekday(), 0.0) for day in coming}


def demand_forecast(orders: DataFrame, current: DataFrame, copied_at: str = COPIED_AT, days: int = 7) -> DataFrame:
    """Expected orders per restaurant and day for the week after the orders were copied, and what came.

    A restaurant's pace over the last four weeks is drawn towards the average of all
    restaurants, the more so the less restaurants differ beyond chance. Weekdays and
    the latest level are learnt from all restaurants together, as most have too few
    orders for that. ``current`` only gives ``actual_orders``; forecasts never depend
    on it. Restaurants without recent orders are forecast too.
    """
    start = dt.datetime.fromisoformat(copied_at).date()
    known = distinct_by_key(orders, ["order_id"]).filter(F.col("restaurant_id").isNotNull())
    day = F.to_date("order_timestamp")
    recent = day.between(F.lit(start - dt.timedelta(LEARNT_DAYS)), F.lit(start - dt.timedelta(1)))
    pace = known.groupBy("restaurant_id").agg(F.count_if(recent).alias("n"))

    # Two small summaries: one row, and one row per day learnt from.
    mean, variance = pace.agg(F.avg("n"), F.var_pop("n")).first()
    factors = day_factors(dict(known.filter(recent).groupBy(day).agg(F.count(F.lit(1))).collect()), start, days)
    # Chance alone makes the variance equal to the mean; only what is beyond it tells restaurants apart.
    own = max(0.0, 1 - mean / variance) if variance else 0.0
    level = (F.col("n") * own + F.lit((mean or 0.0) * (1 - own))) / LEARNT_DAYS

    week = F.array(*(F.struct(F.lit(d).alias("order_date"), F.lit(x).alias("factor")) for d, x in factors.items()))
    forecast = pace.select("restaurant_id", level.alias("level"), F.inline(week))
    came = current.groupBy("restaurant_id", day.alias("order_date")).agg(F.count(F.lit(1)).alias("actual_orders"))
    return forecast.join(came, ["restaurant_id", "order_date"], "left").select(
        "restaurant_id",
        "order_date",
        (F.col("level") * F.col("factor")).alias("forecast_orders"),
        F.coalesce("actual_orders", F.lit(0).cast("long")).alias("actual_orders"),
    )
