"""Revenue by month, country and category with every subtotal, stored for drilling down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.keys import join_dimension
from starlens.plans.star import NO_DATE_KEY, UNKNOWN_KEY, Star

LEVELS = ("month", "country", "category")
FLAGS = tuple(f"by_{level}" for level in LEVELS)


def revenue_cube(star: Star) -> DataFrame:
    """One row per subset of the levels and combination of their values among positive lines.

    The flags ``by_...`` name the subset, as NULL is also a value of its own. Lines are reduced
    to one row per month, category and customer before they are joined with customers and
    broken down, so a subset costs a row per customer instead of one per line.
    """
    key = F.col("date_sk")
    month = F.when(key != NO_DATE_KEY, F.make_date((key / 10000).cast("int"), (key / 100).cast("int") % 100, F.lit(1)))
    lines = star.fact_orders.where("line_total > 0")
    sales = lines.groupBy(month.alias("month"), "customer_sk", "product_sk").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("revenue"))
    sales = join_dimension(sales, star.dim_product, "product_sk", "product_sk", ["category"], salt_by=["customer_sk", "month"])
    sales = sales.groupBy("month", "customer_sk", "category").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    sales = join_dimension(sales, star.dim_customer, "customer_sk", "customer_sk", ["country"], salt_by=["month", "category"])
    known = F.when(F.col("customer_sk") != UNKNOWN_KEY, F.col("customer_sk"))
    flags = [(F.grouping(level) == 0).alias(flag) for level, flag in zip(LEVELS, FLAGS)]
    cube = sales.cube(*LEVELS).agg(*flags, F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
                                   F.count_distinct(known).alias("customers"))
    # Without any line there is no grand total either.
    return cube.where("lines > 0").select(*FLAGS, *LEVELS, "lines", "revenue", "customers")


def store_cube(spark: SparkSession, cube: DataFrame, path: str) -> DataFrame:
    """Write the cube, a folder for each subset, so that a view reads only the rows it shows."""
    cube.write.partitionBy(*FLAGS).parquet(path)
    return spark.read.schema(cube.schema).parquet(path).select(*cube.columns)
