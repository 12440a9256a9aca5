"""The trusted star and the audit trend against full audits of the same rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlens import jobs
from starlens.plans import audit_trend, trusted
from starlens.plans.audit import run_audit
from starlens.plans.feeds import merge_customer_updates, merge_order_feed
from starlens.plans.star import build_star_frames, read_star
from starlens.session import new_run_dir
from starlens.sources.readers import Sources, scan_source
from tests.oracle import data_folder


def test_trusted_star_has_no_errors_and_loses_no_row(spark):
    src = jobs.sources(spark, data_folder("sf0.01"))
    root = new_run_dir(spark, "trusted-test")
    kept_out = {r["table_name"]: r["n"] for r in trusted.publish_trusted_star(spark, src, jobs.AS_OF, root)
                .groupBy("table_name").agg(F.count("id").alias("n")).collect()}
    star = read_star(spark, root)
    failing = {r["check_name"] for r in run_audit(star, jobs.AS_OF).where("severity = 'ERROR' AND affected > 0").collect()}
    assert failing == set()
    assert star.fact_orders.count() > 0
    assert star.fact_orders.count() + kept_out["src_orders"] == src.orders.count()
    assert star.dim_customer.count() - 1 + kept_out["src_customers"] == src.customers.count()
    assert star.dim_product.count() - 1 + kept_out["src_products"] == src.products.count()


def feeds_of(spark, folder):
    return scan_source(spark, folder, "order_feed"), scan_source(spark, folder, "customer_updates")


def full_audit(spark, src, orders, customers, day):
    """Counts of an audit of everything, with the changes up to ``day`` applied."""
    end = F.lit(day + dt.timedelta(days=1))
    merged = Sources(merge_customer_updates(src.customers, customers.where(F.col("changed_at") < end)), src.products,
                     merge_order_feed(src.orders, orders.where(F.col("arrived_at") < end)))
    return [r["affected"] for r in run_audit(build_star_frames(spark, merged, numbered=False), day).collect()]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_trend_equals_full_audits(spark, folder_name):
    folder = data_folder(folder_name)
    src, changes = jobs.sources(spark, folder), feeds_of(spark, folder)
    rows = jobs.audit_trend(spark, folder).collect()
    assert len(rows) == 31 * 24
    counts = {}
    for row in rows:
        counts.setdefault(row["day"], []).append(row["affected"])
    for day in (dt.date(2026, 5, 1), dt.date(2026, 5, 12), dt.date(2026, 5, 31)):
        assert counts[day] == full_audit(spark, src, *changes, day)
    start = [r["affected"] for r in run_audit(build_star_frames(spark, src, numbered=False), jobs.AS_OF).collect()]
    assert [r["affected"] - r["change"] for r in rows[:24]] == start


def test_late_changes_and_batches(spark):
    """Rows made up for the test: a change overtaken by a later one, a line deleted and placed
    again, an unknown customer who signs up, and an address shared for a while."""
    customers = spark.createDataFrame(
        [(1, "A", "B", "a@x.org", None, None, dt.date(2026, 5, 4), "DE")], jobs.sources(spark, data_folder("odd")).customers.schema)
    src = Sources(customers, jobs.sources(spark, data_folder("odd")).products.limit(0), spark.createDataFrame(
        [(1, 2, None, 1, None, dt.datetime(2026, 5, 9)), (2, 1, None, -1, None, None)],
        jobs.sources(spark, data_folder("odd")).orders.schema))
    feed, updates = feeds_of(spark, data_folder("odd"))
    at = lambda day: dt.datetime(2026, 5, day, 23, 59, 59)
    lines = spark.createDataFrame([
        (3, "update", 2, 1, None, 0, None, None, at(1)), (2, "update", 2, 1, None, -5, None, None, at(2)),
        (4, "delete", 1, None, None, None, None, None, at(2)), (4, "delete", 1, None, None, None, None, None, at(2)),
        (5, "insert", 1, 2, None, -3, None, dt.datetime(2026, 5, 3), at(3)),
        (6, "insert", 7, 9, None, 1, None, dt.datetime(2030, 1, 1), at(5))], feed.schema)
    people = spark.createDataFrame([
        (1, 2, "C", None, "a@x.org", None, None, None, None, at(4)), (2, 1, None, "B", "b@x.org", None, None, None, "DE", at(6))],
        updates.schema)
    days = [dt.date(2026, 5, day) for day in (2, 3, 4, 6, 9)]
    expected = [full_audit(spark, src, lines, people, day) for day in days]
    star = build_star_frames(spark, src, numbered=False)

    def trend(root):
        found = audit_trend.read_trend(spark, root, days[0], days[-1]).collect()
        return [[r["affected"] for r in found if r["day"] == day] for day in days]

    whole, parts = new_run_dir(spark, "trend-test"), new_run_dir(spark, "trend-test")
    for root in (whole, parts):
        audit_trend.start_trend(root, star, src, dt.date(2026, 4, 30))
    audit_trend.add_changes(spark, whole, src, lines, people)
    assert trend(whole) == expected
    cut = F.lit(dt.datetime(2026, 5, 4))
    early, late = (lines.where(F.col("arrived_at") < cut), people.where(F.col("changed_at") < cut)), \
        (lines.where(F.col("arrived_at") >= cut), people.where(F.col("changed_at") >= cut))
    audit_trend.add_changes(spark, parts, src, *early)
    between = Sources(merge_customer_updates(src.customers, early[1]), src.products, merge_order_feed(src.orders, early[0]))
    audit_trend.add_changes(spark, parts, between, *late)
    assert trend(parts) == expected


def test_lookups_read_changed_lines_as_stored(spark, monkeypatch):
    read, join = [], audit_trend.join_dimension

    def noted(fact, *args, **options):
        read.extend(fact.inputFiles())
        return join(fact, *args, **options)

    monkeypatch.setattr(audit_trend, "join_dimension", noted)
    jobs.audit_trend(spark, data_folder("sf0.001"))
    assert read and not any("src_orders" in path for path in read)
