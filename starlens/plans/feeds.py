"""Applying change feeds: order-line and customer upserts, customer history, dimension
upserts that keep surrogate keys, and the incremental refresh of the whole star.

Feeds may deliver a change twice (an exact copy with the same sequence number) and may
change one key several times; the change with the largest sequence number wins. The
latest change per key is found with ``max_by`` in a partially aggregated group-by, so a
key with very many changes costs one row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import date_key, full_name_clean
from starlens.operators.keys import global_row_number
from starlens.operators.sequence import keyed_sequence
from starlens.plans.star import (
    UNKNOWN_KEY,
    Star,
    build_dim_date,
    build_dim_product,
    fact_row,
    publish_star,
)
from starlens.sources.layers import read_table, store_changes
from starlens.sources.readers import Sources
from starlens.sources.schemas import CUSTOMER_ATTRIBUTES, ORDER_ATTRIBUTES
from starlens.sources.tables import stage

DELETE = "delete"


def latest_changes(feed: DataFrame, key: str, seq: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the values of the change with the largest ``seq``."""
    latest = feed.groupBy(key).agg(F.max_by(F.struct(seq, *columns), F.col(seq)).alias("__c"))
    return latest.select(key, *[F.col(f"__c.{c}").alias(c) for c in (seq, *columns)])


def merge_order_feed(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Order lines after the feed: the latest change per line wins, deletes remove it.

    Lines without changes keep their snapshot row. Applying the same feed to the result
    again gives the same result.
    """
    latest = latest_changes(feed, "id", "feed_seq", ["op", *ORDER_ATTRIBUTES])
    untouched = snapshot.join(latest.select("id"), "id", "left_anti")
    upserts = latest.where(F.col("op") != DELETE).select("id", *ORDER_ATTRIBUTES)
    return untouched.unionByName(upserts.select(*snapshot.columns))


def merge_customer_updates(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Customers after the changes: each ends with its latest full image; new ids added."""
    latest = latest_changes(updates, "id", "change_seq", CUSTOMER_ATTRIBUTES)
    untouched = snapshot.join(latest.select("id"), "id", "left_anti")
    return untouched.unionByName(latest.select(*snapshot.columns))


def customer_history(snapshot: DataFrame, updates: DataFrame, hot_share: float | None = None,
                     pieces: int | None = None) -> DataFrame:
    """One row per distinct state of each customer with its validity interval.

    States are the snapshot row (valid from NULL) followed by the changes in sequence
    order; a change equal (NULL-safe) to the state before it adds no version. Customers
    without changes keep their snapshot row as version 1 without being shuffled. The
    others are sequenced per customer, with the states of a customer holding a large
    share of all changes split into ordered pieces rather than left to one task.
    """
    changes = (updates.dropDuplicates(["change_seq"])
               .select(F.col("id").alias("customer_id"), *CUSTOMER_ATTRIBUTES,
                       F.col("changed_at").alias("valid_from"), F.col("change_seq").alias("__seq")))
    changed_ids = changes.select("customer_id").distinct()
    base = snapshot.select(F.col("id").alias("customer_id"), *CUSTOMER_ATTRIBUTES,
                           F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                           F.lit(None).cast("long").alias("__seq"))
    quiet = base.join(changed_ids, "customer_id", "left_anti").select(
        "customer_id", F.lit(1).alias("version"), *CUSTOMER_ATTRIBUTES, "valid_from",
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(True).alias("is_current"))
    states = base.join(changed_ids, "customer_id", "left_semi").unionByName(changes)
    ordered = keyed_sequence(states, "customer_id", "__seq", CUSTOMER_ATTRIBUTES,
                             hot_share=hot_share, pieces=pieces)
    same = None
    for c in CUSTOMER_ATTRIBUTES:
        eq = F.col(c).eqNullSafe(F.col(f"__prev_{c}"))
        same = eq if same is None else same & eq
    kept = (ordered.where((F.col("__pos") == 1) | ~same)
            .select("customer_id", *CUSTOMER_ATTRIBUTES, "valid_from", "__seq"))
    versions = keyed_sequence(kept, "customer_id", "__seq", ["valid_from"], hot_share=hot_share, pieces=pieces)
    moving = versions.select(
        "customer_id",
        F.col("__pos").cast("int").alias("version"),
        *CUSTOMER_ATTRIBUTES,
        "valid_from",
        F.col("__next_valid_from").alias("valid_to"),
        (~F.col("__has_next")).alias("is_current"),
    )
    return quiet.select(*moving.columns).unionByName(moving)


def upsert_dim_customer(dim: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer dimension after its source changed: attributes of every customer
    replaced by ``customers`` (full name recomputed), existing keys kept, customers new
    to the dimension keyed after the largest existing key in ascending id."""
    shaped = dimension_rows(dim, customers)
    sentinel = dim.where(F.col("customer_sk") == UNKNOWN_KEY)
    return shaped.unionByName(sentinel.select(*shaped.columns))


def dimension_rows(dim: DataFrame, customers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The rows of ``dim`` that ``customers`` stand for, known or new, with the columns ``keep``."""
    keys = dim.where(F.col("customer_sk") != UNKNOWN_KEY).select("customer_sk", F.col("customer_id").alias("id"))
    keyed = stage(customers.join(keys, "id", "left"), "keyed-customers")  # numbering reads them several times
    known = keyed.where(F.col("customer_sk").isNotNull())
    fresh = keyed.where(F.col("customer_sk").isNull()).drop("customer_sk")
    top = dim.agg(F.coalesce(F.max("customer_sk"), F.lit(UNKNOWN_KEY))).first()[0]
    fresh = global_row_number(fresh, ["id"], "customer_sk", start=top + 1)
    rows = known.unionByName(fresh)
    return rows.select(
        "customer_sk", F.col("id").alias("customer_id"), "first_name", "last_name",
        full_name_clean("first_name", "last_name").alias("full_name"),
        "email", "phone", "birthdate", "signup_date", "country", *keep)


def apply_order_feed(root: str, feed: DataFrame) -> None:
    """Store what the feed changes in the order-line table under ``root``, and nothing else."""
    store_changes(feed.withColumn("gone", F.col("op") == DELETE), root, "id", "feed_seq", "gone")


def apply_to_dimension(spark: SparkSession, root: str, updates: DataFrame) -> None:
    """Store the changed and new customers in the dimension under ``root``; all keys stay."""
    latest = latest_changes(updates, "id", "change_seq", CUSTOMER_ATTRIBUTES)
    changed = dimension_rows(read_table(spark, root, "customer_sk"), latest, ["change_seq"])
    store_changes(changed, root, "customer_sk", "change_seq")


def refreshed_star(spark: SparkSession, src: Sources, order_feed: DataFrame, customer_updates: DataFrame,
                   dim_customer: DataFrame) -> Star:
    """The star after both feeds: customers merged and upserted into ``dim_customer`` (keys
    kept), orders merged, facts recomputed with lookups into the upserted dimension.

    Merged orders and customers are stored once, as numbering and lookups read them repeatedly."""
    customers = merge_customer_updates(src.customers, customer_updates)
    orders = stage(merge_order_feed(src.orders, order_feed), "merged-orders")
    dim_c = stage(upsert_dim_customer(dim_customer, customers), "merged-customers")
    dim_p = build_dim_product(src.products)
    dated = orders.withColumn("date_sk", date_key("ordered_at")).drop("ordered_at")
    rows = orders.count()
    numbered = global_row_number(dated, ["id"], "order_sk", rows=rows)
    fact = fact_row(numbered, dim_c, dim_p, keys_from=orders).select(
        "order_sk", "order_id", "customer_sk", "product_sk", "date_sk", "quantity", "unit_price", "line_total")
    return Star(build_dim_date(spark), dim_c, dim_p, fact, rows)


def refresh_and_audit(spark: SparkSession, root: str, star: Star, as_of: dt.date) -> tuple[Star, DataFrame]:
    """Validate and publish the refreshed star, then rerun the 24-check audit on it."""
    from starlens.plans.audit import run_audit

    _, published = publish_star(spark, star, root)
    findings = run_audit(published, as_of)
    findings.coalesce(1).write.mode("overwrite").parquet(f"{root}/findings")
    return published, findings
