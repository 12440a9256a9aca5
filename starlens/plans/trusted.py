"""A star of sound rows only, and a quarantine of all others with the reasons."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import date_key
from starlens.operators.frames import union_all
from starlens.operators.keys import join_dimension
from starlens.plans.audit import CUSTOMER_RULES, ERROR, FACT_RULES, PRODUCT_RULES, Rule
from starlens.plans.star import UNKNOWN_KEY, build_star_frames, publish_star
from starlens.sources.readers import Sources

QUARANTINE = "quarantine"
REASONS = "reasons"


def with_reasons(rows: DataFrame, rules: Sequence[Rule], as_of: dt.date) -> DataFrame:
    """``rows`` with the labels of the ERROR checks that each fails, in rule order.

    A row fails a check for repeated values if any other row holds its value.
    """
    failed = []
    for rule in (r for r in rules if r.severity == ERROR):
        if rule.repeated:
            flag = f"__repeated_{rule.repeated}"
            repeated = rows.groupBy(rule.repeated).count().where("count > 1").select(rule.repeated, F.lit(True).alias(flag))
            rows = join_dimension(rows, repeated, rule.repeated, rule.repeated, [flag], salt_by=["id"])
            failed.append(F.when(F.col(flag), rule.label))
        else:
            failed.append(F.when(rule.predicate(as_of), rule.label))
    return rows.withColumn(REASONS, F.array_compact(F.array(*failed)))


def _judged(spark: SparkSession, rows: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """The source columns and reasons, written once for the star and the quarantine to read."""
    rows.select(*columns, REASONS).write.parquet(path)
    return spark.read.parquet(path)


def _sound(judged: DataFrame) -> DataFrame:
    return judged.where(F.size(REASONS) == 0).drop(REASONS)


def judge_sources(spark: SparkSession, src: Sources, as_of: dt.date, work: str) -> Sources:
    """The sources with the column ``reasons``, stored under ``work``.

    Order lines are judged last: customers and products kept out are unknown to them.
    """
    customers = _judged(spark, with_reasons(src.customers, CUSTOMER_RULES, as_of), src.customers.columns, f"{work}/customers")
    products = with_reasons(src.products.withColumn("list_price", F.col("price")), PRODUCT_RULES, as_of)
    products = _judged(spark, products, src.products.columns, f"{work}/products")
    lines = join_dimension(src.orders, _sound(customers).select("id", F.lit(1).alias("customer_sk")),
                           "customer_id", "id", ["customer_sk"], salt_by=["id"])
    lines = join_dimension(lines, _sound(products).select("id", F.lit(1).alias("product_sk"), F.col("price").alias("list_price")),
                           "product_id", "id", ["product_sk", "list_price"], salt_by=["id"])
    lines = lines.withColumn("date_sk", date_key("ordered_at")).fillna(UNKNOWN_KEY, ["customer_sk", "product_sk"])
    orders = _judged(spark, with_reasons(lines, FACT_RULES, as_of), src.orders.columns, f"{work}/orders")
    return Sources(customers, products, orders)


def publish_trusted_star(spark: SparkSession, src: Sources, as_of: dt.date, root: str) -> DataFrame:
    """Publish the star of all rows that pass every ERROR check, together with the quarantine,
    which is returned: ``table_name``, ``id`` and ``reasons`` of every row kept out."""
    judged = judge_sources(spark, src, as_of, f"{root}/judged")
    named = {"src_customers": judged.customers, "src_products": judged.products, "src_orders": judged.orders}
    kept_out = union_all([rows.where(F.size(REASONS) > 0).select(F.lit(name).alias("table_name"), "id", REASONS)
                          for name, rows in named.items()])
    sound = Sources(_sound(judged.customers), _sound(judged.products), _sound(judged.orders))
    version, _ = publish_star(spark, build_star_frames(spark, sound), root, {QUARANTINE: kept_out})
    return spark.read.parquet(f"{root}/{version}/{QUARANTINE}")
