"""Streaming jobs give one result however the feed is cut into files and micro-batches."""

import pytest
from pyspark.sql import functions as F

from starlens.plans.star import build_dim_customer, build_dim_product, build_fact_orders
from starlens.session import new_run_dir
from starlens.sources.readers import read_sources
from starlens.streaming import feed
from tests.oracle import sf_dir


@pytest.fixture(scope="module")
def feeds(spark):
    """The same changes as one file, and as six files with arrivals mixed and copies in several files."""
    changes = spark.read.parquet(f"{sf_dir('0.001')}/order_feed.parquet")
    folder = new_run_dir(spark, "test-feed")
    mixed = changes.unionByName(changes.where("feed_seq % 9 = 0").withColumn("arrived_at", F.col("arrived_at")))
    mixed.repartition(6, F.rand(5)).write.parquet(f"{folder}/order_feed.parquet")
    return [(sf_dir("0.001"), None), (folder, None), (folder, 1)]


def run_all(spark, feeds, job):
    found = []
    for folder, files in feeds:
        run = new_run_dir(spark, "test-stream")
        stream = feed.feed_stream(spark, folder, max_files_per_trigger=files)
        table = job(stream, f"{run}/table", f"{run}/checkpoint")
        rows = sorted(map(str, table.select(*sorted(table.columns)).collect()))
        again = job(feed.feed_stream(spark, folder, max_files_per_trigger=files), f"{run}/table", f"{run}/checkpoint")
        assert sorted(map(str, again.select(*sorted(again.columns)).collect())) == rows
        found.append(rows)
    assert found[0] and found[0] == found[1] == found[2]


def test_landing(spark, feeds):
    run_all(spark, feeds, lambda *args: feed.land_order_feed(spark, *args))


def test_daily_revenue(spark, feeds):
    run_all(spark, feeds, lambda *args: feed.stream_daily_revenue(spark, *args))


def test_feed_quality(spark, feeds):
    customers = read_sources(spark, sf_dir("0.001")).customers
    run_all(spark, feeds, lambda stream, *args: feed.stream_feed_quality(spark, stream, customers, *args))


def test_fact(spark, feeds):
    src = read_sources(spark, sf_dir("0.001"))
    dims = build_dim_customer(src.customers), build_dim_product(src.products)
    initial = build_fact_orders(src.orders, *dims, numbered=False)
    run_all(spark, feeds, lambda *args: feed.stream_order_feed_to_fact(spark, *args, initial, *dims))


def test_fact_after_a_stop_while_it_was_first_stored(spark):
    src = read_sources(spark, sf_dir("0.001"))
    dims = build_dim_customer(src.customers), build_dim_product(src.products)
    initial = build_fact_orders(src.orders, *dims, numbered=False)
    run = new_run_dir(spark, "test-stop")
    initial.limit(10).write.parquet(f"{run}/table/layer-stopped")  # what a stopped run left
    stream = feed.feed_stream(spark, sf_dir("0.001"))
    table = feed.stream_order_feed_to_fact(spark, stream, f"{run}/table", f"{run}/checkpoint", initial, *dims)
    assert table.count() > 0.9 * src.orders.count()
