"""Customer retention by cohort of first purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cohort_retention(orders: DataFrame, customers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each month since.

    Purchases are lines of known customers with a positive amount, dated from ``start`` to
    ``end``. Lines are reduced to one row per customer and month before anything else, so a
    customer with very many lines costs one row a month.
    """
    day = F.to_date("ordered_at")
    bought = day.between(F.lit(start), F.lit(end)) & (F.col("quantity") * F.col("unit_price") > 0)
    months = (orders.where(bought & F.col("customer_id").isNotNull())
              .select("customer_id", F.trunc(day, "month").alias("month")).distinct()
              .join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"))
    dated = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counted = dated.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))
