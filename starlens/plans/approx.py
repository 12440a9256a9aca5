"""Approximate measures that stay cheap on very large fact tables.

They use Spark's mergeable sketches (HyperLogLog for distinct counts, the Greenwald-
Khanna summary behind ``percentile_approx``) or, where the exact answer is as cheap,
partial aggregation; none needs a shuffle of raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.plans.star import NO_DATE_KEY, UNKNOWN_KEY, Star

PRICE_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


SKETCH_LOG_SIZE = 14


def monthly_active_customers(star: Star, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Distinct known customers per order month, with the exact number of dated lines.

    Every month is counted by a HyperLogLog sketch of ``2 ** log_size`` registers, whose
    relative error is about 0.8%; months with few customers come out exact.
    """
    lines = star.fact_orders.where((F.col("date_sk") != NO_DATE_KEY) & (F.col("customer_sk") != UNKNOWN_KEY))
    months = lines.groupBy((F.col("date_sk") / 100).cast("int").alias("ym")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_sk", log_size)).alias("active_customers"),
        F.count(F.lit(1)).cast("long").alias("lines"))
    return months.select(
        (F.col("ym") / 100).cast("int").cast("smallint").alias("year"),
        (F.col("ym") % 100).cast("smallint").alias("month_number"),
        "active_customers", "lines").orderBy("year", "month_number")


def price_quantiles(orders: DataFrame, column: str = "unit_price",
                    probs: Sequence[float] = PRICE_PERCENTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (rank error about 1/accuracy of the values), one row each."""
    x = F.col(column).cast("double")
    row = orders.agg(F.percentile_approx(x, list(probs), accuracy).alias("q"))
    entries = [F.struct(F.lit(float(p)).alias("pct"), F.col("q")[i].alias("value")) for i, p in enumerate(probs)]
    return row.select(F.inline(F.array(*entries)))


def top_products(orders: DataFrame, n: int = 20, key: str = "product_id") -> DataFrame:
    """Products on the most lines, with their line counts, ranked by count then key.

    Counting per product is one partially aggregated pass (each task sends one row per
    product it saw), and only the top ``n`` rows are kept, so the exact answer costs no
    more than a sketch would.
    """
    counts = (orders.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).cast("long").alias("lines")))
    top = counts.orderBy(F.col("lines").desc(), F.col(key).asc()).limit(n)
    order = Window.orderBy(F.col("lines").desc(), F.col(key).asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), key, "lines").orderBy("rank")
