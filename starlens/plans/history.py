"""Facts on versioned customers: each order line keeps the customer state of its own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import line_total
from starlens.operators.asof import join_in_force, micros
from starlens.plans.star import LINE_TOTAL_PRECISION
from starlens.sources.tables import commit_version, new_version, stage_tables

DIMENSION, FACT = "dim_customer_history", "fact_orders_history"


def link_to_history(orders: DataFrame, history: DataFrame, **options) -> DataFrame:
    """Order lines with the version and country of their customer when they were placed.

    A customer's first version also holds for lines placed before it; undated lines take the
    current version; lines without a known customer take version 0 and no country.
    """
    first = F.when(F.col("version") > 1, micros("valid_from"))
    versions = history.select("customer_id", "version", "country", first.alias("since"))
    lines = orders.select(F.col("id").alias("order_id"), "customer_id", micros("ordered_at").alias("at"),
                          line_total("quantity", "unit_price", LINE_TOTAL_PRECISION).alias("line_total"))
    linked = join_in_force(lines, versions, "customer_id", "at", "since", "version", ["country"], **options)
    return linked.select("order_id", "customer_id", F.coalesce("version", F.lit(0)).alias("version"), "country", "line_total")


def publish_history(spark: SparkSession, root: str, orders: DataFrame, history: DataFrame) -> DataFrame:
    """Write the versioned dimension, then the fact that refers to it; both appear together.

    The fact is linked to the stored versions, so its version numbers are those readers see.
    """
    version = new_version()
    stored = stage_tables(root, version, {DIMENSION: history})[DIMENSION]
    fact = stage_tables(root, version, {FACT: link_to_history(orders, spark.read.parquet(stored))})[FACT]
    commit_version(spark, root, version, [DIMENSION, FACT])
    return spark.read.parquet(fact)
