"""Serving queries from the published star, and releases that are read by name."""

import datetime as dt
import shutil
import time

import pytest

from starlens import jobs, session
from starlens.plans import releases
from starlens.plans.feeds import refreshed_star
from starlens.plans.star import build_dim_customer, publish_star
from starlens.session import new_run_dir
from starlens.sources.readers import scan_source
from tests.oracle import  sf_dir


@pytest.fixture
def folder(tmp_path):
    """The source tables in a folder that no star was published for."""
    for name in ("src_customers", "src_products", "src_orders", "order_feed", "customer_updates"):
        shutil.copyfile(f"{sf_dir('0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def reads_sources(df):
    return any("/src_" in path for path in df.inputFiles())


def test_anomaly_scores_look_keys_up_once(spark, folder):
    assert not reads_sources(jobs.order_anomaly_scores(spark, folder))


def test_refreshed_star_merges_the_feeds_once(spark, folder):
    src, changes = jobs.sources(spark, folder), [scan_source(spark, folder, name) for name in ("order_feed", "customer_updates")]
    star = refreshed_star(spark, src, *changes, build_dim_customer(src.customers))
    read = {path.split("/")[-1] for frame in (star.fact_orders, star.dim_customer) for path in frame.inputFiles()}
    assert not read & {"src_orders.parquet", "src_customers.parquet", "order_feed.parquet", "customer_updates.parquet"}


def test_a_release_name_is_given_once(spark, folder):
    root = new_run_dir(spark, "release-test")
    star = jobs.star(spark, folder, numbered=True)
    publish_star(spark, star, root, release="one")
    before = releases.read_release(spark, root, "one").fact_orders.count()
    with pytest.raises(ValueError):
        publish_star(spark, star, root, release="one")
    assert releases.read_release(spark, root, "one").fact_orders.count() == before
    with pytest.raises(FileNotFoundError):
        releases.read_release(spark, root, "two")


def test_a_large_fact_is_sorted_in_more_tasks(spark, folder, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    src, changes = jobs.sources(spark, folder), [scan_source(spark, folder, name) for name in ("order_feed", "customer_updates")]
    star = refreshed_star(spark, src, *changes, build_dim_customer(src.customers))
    fact = publish_star(spark, star, new_run_dir(spark, "large-fact"))[1].fact_orders
    assert len(fact.inputFiles()) > 16
    assert fact.count() == star.fact_rows == star.fact_orders.count()
