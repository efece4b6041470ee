"""The dashboard's reports: answered from one stored fact and published together."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..sources.tables import Sources, replace_table
from ..sources.versions import Versions
from . import experiments, metrics
from .marts import fct_order_items
from .stored import Layout, sources_record, store_fact


@dataclass(frozen=True)
class Report:
    """How a report follows from the fact, its key, and its order where that matters."""

    answer: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...] = ()
    order: tuple[Column, ...] = ()


def reports() -> dict[str, Report]:
    return {
        "daily_revenue": Report(metrics.daily_revenue, ("order_date",), (F.col("order_date"),)),
        "top_products": Report(
            metrics.top_products,
            ("product_id",),
            (F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()),
        ),
        "cross_sell_rate": Report(metrics.cross_sell_rate),
        "user_summary": Report(metrics.user_summary, ("user_id",)),
        "assignment_split": Report(experiments.assignment_split, ("exp_variant",)),
        "exposure_rate": Report(experiments.exposure_rate, ("exp_variant",)),
        "treatment_effect": Report(
            lambda fact: experiments.treatment_effect(experiments.user_metrics(experiments.order_summary(fact))),
            ("exp_variant", "is_exp_exposed"),
            (F.col("exp_variant"), F.col("is_exp_exposed")),
        ),
    }


def figures(name: str, report: Report, table: DataFrame) -> DataFrame:
    """A report with one row per row and figure: its name, the row's key as text and place, the figure's name and value.

    Only reports of a few rows (days, variants, a top ten) have an order, so
    numbering them needs no partitions.
    """
    place = F.row_number().over(Window.orderBy(*report.order)).cast("long") if report.order else F.lit(None).cast("long")
    key = F.concat_ws("/", *(F.col(c).cast("string") for c in report.key)) if report.key else F.lit("")
    names = [f.name for f in table.schema if isinstance(f.dataType, NumericType) and f.name not in report.key]
    values = F.array(*(F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names))
    placed = table.select(F.lit(name).alias("report"), key.alias("row_key"), place.alias("position"), values.alias("values"))
    return placed.select("report", "row_key", "position", F.inline("values"))


def publish_reports(spark: SparkSession, source_dir: str, layout: Layout, parallel: int = 4) -> DataFrame:
    """Store the fact, answer every report from it and publish them all at once.

    Each report is a table of its own under ``layout.mart("reports")``, sorted if it
    has an order. All of them are written beside the published ones and change
    places with them in one step, so a dashboard never mixes two runs, and a run
    that was stopped leaves the earlier reports as they were. Returns the figures
    of all reports, read back from the published tables.
    """
    record = sources_record(spark, source_dir)
    fact = store_fact(spark, fct_order_items(Sources(spark, source_dir)), layout, record)
    answers = {name: (report, report.answer(fact)) for name, report in reports().items()}

    def write(path: str) -> None:
        def one(name: str) -> None:
            report, answer = answers[name]
            replace_table(answer.orderBy(*report.order) if report.order else answer, f"{path}/{name}")

        # The reports are independent; the threads only submit their jobs.
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            list(pool.map(one, answers))

    path = Versions(spark, layout.mart("reports")).replace(write, record)
    published = [
        figures(name, report, spark.read.schema(answer.schema).parquet(f"{path}/{name}"))
        for name, (report, answer) in answers.items()
    ]
    result = published[0]
    for other in published[1:]:
        result = result.unionByName(other)
    return result


def _figures_sql(name: str, query: str, key: str, order: str | None, names: list[str]) -> str:
    place = f"row_number() OVER (ORDER BY {order})" if order else "CAST(NULL AS BIGINT)"
    rows = f"(SELECT *, coalesce({key}, '') AS row_key, {place} AS position FROM ({query}))"
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS report, row_key, position, '{n}' AS metric, CAST({n} AS DOUBLE) AS value FROM {rows}" for n in names
    )


# Reference SQL (DuckDB) for the published figures, over the fact as the CTE ``fct``.
PUBLISH_REPORTS_SQL = "\nUNION ALL ".join(
    [
        _figures_sql(
            "daily_revenue", metrics.DAILY_REVENUE_SQL, "strftime(order_date, '%Y-%m-%d')", "order_date",
            ["completed_orders", "total_revenue", "avg_order_value"],
        ),
        _figures_sql(
            "top_products", metrics.TOP_PRODUCTS_SQL, "CAST(product_id AS VARCHAR)",
            "total_revenue DESC NULLS LAST, product_id NULLS LAST", ["total_revenue"],
        ),
        _figures_sql("cross_sell_rate", metrics.CROSS_SELL_RATE_SQL, "''", None, ["cross_sell_rate_pct"]),
        _figures_sql(
            "user_summary", metrics.USER_SUMMARY_SQL, "CAST(user_id AS VARCHAR)", None,
            ["completed_orders", "distinct_products_purchased"],
        ),
        _figures_sql(
            "assignment_split", experiments.ASSIGNMENT_SPLIT_SQL, "exp_variant", None, ["assigned_users", "assignment_share"]
        ),
        _figures_sql(
            "exposure_rate", experiments.EXPOSURE_RATE_SQL, "exp_variant", None,
            ["total_assigned_users", "exposed_users", "exposure_rate_pct"],
        ),
        _figures_sql(
            "treatment_effect", experiments.TREATMENT_EFFECT_SQL, "exp_variant || '/' || is_exp_exposed",
            "exp_variant, is_exp_exposed",
            ["sample_size", "avg_orders_per_user", "multi_item_order_pct", "avg_revenue_per_user"],
        ),
    ]
)
