"""Stored tables keep one place: reruns replace them, stops leave them whole, changed sources are noticed."""

import pytest

from ordersight import jobs
from ordersight.plans import changes, marts, reports, stored
from ordersight.sources.schemas import SOURCES
from ordersight.sources.tables import Sources, new_output_dir
from ordersight.sources.versions import Versions, record_of, resumable_place

from .builders import money, ts, write_sources


def order(order_id, user_id, day, total="10.00", status="completed"):
    return (order_id, user_id, 2, ts(f"{day} 12:00:00"), status, money(total), "ios", 1)


TABLES = {
    "users": [(1, ts("2026-01-01"), "Cairo", "organic"), (2, ts("2026-01-02"), "Giza", "referral")],
    "restaurants": [(2, "Grill", "Cairo", "Burgers")],
    "products": [(5, 2, "Wrap", money("10.00"))],
    "food_orders": [order(10, 1, "2026-05-01"), order(11, 2, "2026-06-01")],
    "order_items": [(100, 10, 5, 1, money("10.00")), (101, 11, 5, 2, money("10.00"))],
}


@pytest.fixture
def folder(spark):
    return write_sources(spark, TABLES)


def rewrite(spark, folder, name, rows):
    spark.createDataFrame(rows, SOURCES[name].schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_marts_are_replaced_in_one_place(spark, folder):
    before = rows(jobs.build_marts(spark, folder))
    assert before == rows(jobs.build_marts(spark, folder))
    assert {r[1] for r in before} == {None, 202605, 202606}
    # A user is gone and so is the only order of May.
    rewrite(spark, folder, "users", TABLES["users"][1:])
    rewrite(spark, folder, "food_orders", TABLES["food_orders"][1:])
    assert rows(jobs.build_marts(spark, folder)) == [("dim_users", None, 1), ("fct_order_items", 202606, 1)]
    fact = stored.read_fact(spark, jobs.layout_of(spark, folder))
    assert [r.order_id for r in fact.collect()] == [11]


def test_metrics_read_the_stored_fact_until_the_sources_change(spark, folder):
    def reads_fact(df):
        return any("fct_order_items" in path for path in df.inputFiles())

    assert not reads_fact(jobs.daily_revenue(spark, folder))
    jobs.fct_order_items(spark, folder)
    first = jobs.daily_revenue(spark, folder)
    assert reads_fact(first) and first.count() == 2
    rewrite(spark, folder, "order_changes", [(1, "delete", ts("2026-08-20"), 10, *[None] * 7)])
    second = jobs.daily_revenue(spark, folder)
    assert not reads_fact(second) and second.count() == 1
    assert jobs.monthly_revenue(spark, folder).count() == 1
    assert reads_fact(jobs.daily_revenue(spark, folder))


def test_an_empty_extract_keeps_the_raw_table_and_the_fact_is_not_taken_for_current(spark, folder):
    jobs.raw_load(spark, folder)
    rewrite(spark, folder, "users", [])
    loaded = {r.table_name: (r.rows_read, r.rows_written) for r in jobs.raw_load(spark, folder).collect()}
    assert loaded["users"] == (0, 2) and loaded["food_orders"] == (2, 2)
    jobs.build_marts(spark, folder)
    layout = jobs.layout_of(spark, folder)
    assert stored.fact_path(spark, layout) and not stored.fact_path(spark, layout, stored.sources_record(spark, folder))


def test_a_stopped_run_leaves_the_version_in_use(spark):
    table = Versions(spark, new_output_dir(spark, "versions"))

    def stopped(path):
        spark.range(3).write.parquet(path)
        raise KeyboardInterrupt

    assert table.current() is None
    with pytest.raises(KeyboardInterrupt):
        table.replace(stopped)
    assert table.current() is None
    for n in (1, 2, 5):
        table.replace(lambda path, n=n: spark.range(n).write.mode("overwrite").parquet(path), str(n))
        with pytest.raises(KeyboardInterrupt):
            table.replace(lambda path: stopped(f"{path}/part"))
        assert spark.read.parquet(table.current()).count() == n
        assert table.current(str(n)) and not table.current("other")


def test_reports_are_published_together(spark, folder, monkeypatch):
    layout = jobs.layout_of(spark, folder)
    first = rows(jobs.publish_reports(spark, folder))
    assert ("daily_revenue", "2026-05-01", 1, "total_revenue", 10.0) in first
    assert ("top_products", "5", 1, "total_revenue", 30.0) in first
    assert ("cross_sell_rate", "", None, "cross_sell_rate_pct", 0.0) in first
    published = Versions(spark, layout.mart("reports"))
    place = published.current()
    for name, report in reports.reports().items():
        assert set(report.key) <= set(spark.read.parquet(f"{place}/{name}").columns)

    rewrite(spark, folder, "food_orders", TABLES["food_orders"][:1])
    write = reports.replace_table

    def fails_late(df, path, *rest):
        if path.endswith("treatment_effect"):
            raise RuntimeError("stopped for the test")
        write(df, path, *rest)

    monkeypatch.setattr(reports, "replace_table", fails_late)
    with pytest.raises(RuntimeError):
        jobs.publish_reports(spark, folder)
    assert published.current() == place
    assert spark.read.parquet(f"{place}/daily_revenue").count() == 2
    monkeypatch.undo()
    again = rows(jobs.publish_reports(spark, folder))
    assert again == rows(jobs.publish_reports(spark, folder))
    assert [r for r in again if r[0] == "daily_revenue"] == [r for r in first if r[1] == "2026-05-01"]


def test_an_empty_fact_can_be_read(spark):
    folder = write_sources(spark, {})
    assert jobs.fct_order_items(spark, folder).count() == 0
    fact = stored.read_fact(spark, jobs.layout_of(spark, folder))
    assert fact.count() == 0 and jobs.daily_revenue(spark, folder).count() == 0
    assert fact.dtypes == marts.fct_order_items(Sources(spark, folder)).dtypes


def change(change_id, op, at, order_id, status="completed"):
    return (change_id, op, ts(at), *order(order_id, 1, "2026-05-01", status=status))


def test_order_history_only_grows(spark, folder):
    feed = f"{folder}/order_changes.parquet"
    # Made-up changes; the second was made before the first, by its own time.
    first = [change(1, "update", "2026-08-20", 10, "refunded"), change(2, "update", "2026-08-18", 10), change(3, "insert", "2026-08-21", 12)]
    rewrite(spark, folder, "order_changes", first)

    def versions():
        return rows(jobs.order_history(spark, folder).select("order_id", "version", "op", "valid_from", "valid_to", "is_current"))

    before = versions()
    copied = ts(changes.COPIED_AT)
    assert before == sorted(
        [
            (10, 1, "copy", copied, ts("2026-08-20"), False),
            (10, 2, "update", ts("2026-08-20"), ts("2026-08-20"), False),
            (10, 3, "update", ts("2026-08-20"), None, True),
            (11, 1, "copy", copied, None, True),
            (12, 1, "insert", ts("2026-08-21"), None, True),
        ],
        key=str,
    )
    path = f"{jobs.layout_of(spark, folder).mart('order_versions')}/0/versions"
    assert versions() == before and spark.read.parquet(path).count() == 5
    more = [first[0], change(4, "delete", "2026-08-22", 12)]
    spark.createDataFrame(more, SOURCES["order_changes"].schema).coalesce(1).write.mode("append").parquet(feed)
    after = versions()
    assert spark.read.parquet(path).count() == 6 and len(after) == 6
    assert (12, 2, "delete", ts("2026-08-22"), None, False) in after
    current = {r.order_id for r in jobs.order_history(spark, folder).where("is_current").collect()}
    assert current == {r.order_id for r in jobs.apply_order_changes(spark, folder).collect()} == {10, 11}


def test_a_stream_keeps_its_place_while_its_feed_only_grows(spark, tmp_path):
    feed, base, root = (str(tmp_path / n) for n in ("feed", "base", "root"))
    for path in (feed, base):
        spark.range(2).write.parquet(path)
    record = record_of(spark, [base])
    place = resumable_place(spark, root, [base], feed)
    assert resumable_place(spark, root, [base], feed) == place
    spark.range(1).write.mode("append").parquet(feed)
    assert resumable_place(spark, root, [base], feed) == place
    spark.range(2).write.mode("overwrite").parquet(feed)
    moved = resumable_place(spark, root, [base], feed)
    assert moved != place
    spark.range(2).write.mode("overwrite").parquet(base)
    assert record_of(spark, [base]) != record
    assert resumable_place(spark, root, [base], feed) not in (place, moved)


def test_raw_load_drops_repeated_rows(spark, folder, monkeypatch):
    rewrite(spark, folder, "order_items", TABLES["order_items"] * 2)
    for few in (stored.FEW_KEYS, 0):  # few keys repeat, then many
        monkeypatch.setattr(stored, "FEW_KEYS", few)
        loaded = {r.table_name: (r.rows_read, r.rows_written) for r in jobs.raw_load(spark, folder).collect()}
        assert loaded["order_items"] == (4, 2) and loaded["food_orders"] == (2, 2)


def test_months_of_changed_orders_need_no_merge_of_all_orders(spark, folder):
    # Made-up changes: one order moves to July, a new one is deleted again.
    moved = (1, "update", ts("2026-08-20"), *order(10, 1, "2026-07-01"))
    gone = [(2, "insert", ts("2026-08-20"), *order(12, 1, "2026-03-01")), (3, "delete", ts("2026-08-21"), 12, *[None] * 7)]
    rewrite(spark, folder, "order_changes", [moved, *gone])
    months = stored.touched_months(Sources(spark, folder))
    assert {r.order_month for r in months.collect()} == {202605, 202607}
    # The copied orders are read once, the feed twice.
    assert months._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 3
