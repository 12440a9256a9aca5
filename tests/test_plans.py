"""Physical plans: no Python functions, and only needed columns read from Parquet."""

import re

import pytest

from starlens import jobs
from tests.oracle import sf_dir

JOBS = ["kpis", "revenue_by_category", "orders_over_time", "top_customers", "search_orders",
        "audit_fact_checks", "customer_issue_flags", "value_divergence", "orphan_keys",
        "approx_monthly_active_customers", "merge_customer_updates", "order_anomaly_scores"]


@pytest.fixture(autouse=True)
def nothing_published(monkeypatch):
    """These plans start from the sources, whatever star other runs have published."""
    monkeypatch.setattr(jobs, "published_star", lambda spark, data_dir: None)


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_functions(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf_dir("0.001")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_revenue_trend_reads_only_the_columns_it_needs(spark):
    # The trend reads no dimension key: only what the date key and the line total are made of.
    plan = executed_plan(jobs.orders_over_time(spark, sf_dir("0.001")))
    order_scans = [line for line in plan.splitlines() if "src_orders.parquet" in line]
    assert order_scans
    for line in order_scans:
        schema = line[line.index("ReadSchema: struct<") + len("ReadSchema: struct<"):].rstrip(">")
        fields = set(re.findall(r"(\w+):", schema))
        assert fields == {"quantity", "unit_price", "ordered_at"}
    assert "src_customers" not in plan and "src_products" not in plan


@pytest.mark.parametrize("name, absent", [
    ("kpis", None), ("revenue_by_category", "src_customers"), ("top_customers", "src_products"),
    ("search_customers", "src_products"), ("search_products", "src_customers")])
def test_queries_join_only_the_dimensions_they_read(spark, name, absent):
    plan = executed_plan(getattr(jobs, name)(spark, sf_dir("0.001")))
    assert absent is None or absent not in plan


@pytest.mark.parametrize("name", ["distinct_countries", "distinct_categories", "audit_customer_checks",
                                  "audit_product_checks"])
def test_attribute_queries_number_nothing(spark, name):
    assert "Window" not in executed_plan(getattr(jobs, name)(spark, sf_dir("0.001")))
