"""Merging customer records of one person into one record that keeps all of their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import strip_ws
from starlens.plans.learn import customer_duplicate_clusters
from starlens.sources.tables import publish_tables, read_current

MERGED, PERSON_OF = "merged_customers", "person_of_customer"
MERGED_ATTRIBUTES = ("first_name", "last_name", "email", "phone", "country")


def person_of_customer(customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``person_id``, the smallest id among a person's records."""
    clusters = customer_duplicate_clusters(customers).select("id", "cluster_id")
    return customers.join(clusters, "id", "left").select(
        F.col("id").alias("customer_id"), F.coalesce("cluster_id", "id").alias("person_id"))


def merge_records(customers: DataFrame, persons: DataFrame, orders: DataFrame) -> DataFrame:
    """One record per person, with the lines and positive spend of all their customer ids.

    Each attribute comes unchanged from the person's first record that has one: not NULL and
    more than white space.
    """
    firsts = [F.min_by(name, F.when(strip_ws(name) != "", F.col("id"))).alias(name) for name in MERGED_ATTRIBUTES]
    records = customers.join(persons, customers["id"] == persons["customer_id"]).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("records"), *firsts)
    value = F.col("quantity") * F.col("unit_price")
    bought = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.when(value > 0, value)).cast("decimal(38,2)").alias("spent"))
    credited = bought.join(persons, "customer_id").groupBy("person_id").agg(
        F.sum("lines").alias("lines"), F.sum("spent").cast("decimal(38,2)").alias("spent"))
    return records.join(credited, "person_id", "left").select(
        "person_id", "records", *MERGED_ATTRIBUTES, F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
        F.coalesce("spent", F.lit(0).cast("decimal(38,2)")).alias("total_spent"))


def publish_merged_customers(spark: SparkSession, root: str, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Write the merged records together with the map from old customer ids to persons."""
    persons = person_of_customer(customers).checkpoint()
    publish_tables(spark, root, {MERGED: merge_records(customers, persons, orders), PERSON_OF: persons})
    return read_current(spark, root, MERGED)
