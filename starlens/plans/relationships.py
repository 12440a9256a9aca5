"""Implied foreign keys: which columns hold the key values of another table.

All columns of all tables are compared at once. Each row gives its values, every distinct
value of a column is counted once, and one shuffle brings the columns that hold a value
together. A pair of columns then costs one small row per shared value, and no two columns
are ever joined with each other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.operators.frames import union_all

LEAST_COVERAGE = 0.9
LEAST_USED = 0.5
INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every integer and string value of every table: ``place`` (table and column), the value
    in ``number`` or ``word``, and ``n``, the rows that hold it. NULLs are counted too."""
    frames = []
    for table, df in tables.items():
        entries = [F.struct(
            F.struct(F.lit(table).alias("table"), F.lit(field.name).alias("column")).alias("place"),
            F.lit(isinstance(field.dataType, T.StringType)).alias("is_word"),
            (F.col(f"`{field.name}`") if isinstance(field.dataType, INTEGERS) else F.lit(None)).cast("long").alias("number"),
            (F.col(f"`{field.name}`") if isinstance(field.dataType, T.StringType) else F.lit(None)).cast("string").alias("word"))
            for field in df.schema if isinstance(field.dataType, (*INTEGERS, T.StringType))]
        if entries:
            frames.append(df.select(F.inline(F.array(*entries))))
    return union_all(frames).groupBy("place", "is_word", "number", "word").agg(F.count(F.lit(1)).alias("n"))


def discover_relationships(tables: Mapping[str, DataFrame], least_coverage: float = LEAST_COVERAGE,
                           least_used: float = LEAST_USED) -> DataFrame:
    """Columns that refer to a key of another table, with how well they fit.

    A key is a column of a non-empty table without NULLs or repeated values. A column refers
    to it if at least ``least_coverage`` of its values are among the key's and more than
    ``least_used`` of the key's values occur in it; of several such keys those used most count.
    """
    values = column_values(tables).checkpoint()
    filled = F.col("number").isNotNull() | F.col("word").isNotNull()
    columns = values.groupBy("place").agg(
        F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled"),
        F.count(F.when(filled, 1)).alias("distinct"),
        (F.min(filled) & (F.max("n") == 1)).alias("is_key"))
    # One row per column of the tables.
    keys = F.broadcast(columns.where("is_key").select("place", F.lit(True).alias("is_key")))
    held = values.where(filled).join(keys, "place", "left").groupBy("is_word", "number", "word").agg(
        F.collect_list(F.struct("place", "n")).alias("children"),
        F.collect_list(F.when(F.col("is_key"), F.col("place"))).alias("parents"))
    pairs = (held.where(F.size("parents") > 0).select("children", F.explode("parents").alias("parent"))
             .select("parent", F.inline("children")).where(F.col("place.table") != F.col("parent.table"))
             .groupBy(F.col("place").alias("child"), "parent")
             .agg(F.sum("n").alias("covered"), F.count(F.lit(1)).alias("shared")))
    child = columns.select(F.col("place").alias("child"), F.col("filled"))
    parent = columns.select(F.col("place").alias("parent"), F.col("distinct").alias("values"))
    measured = pairs.join(F.broadcast(child), "child").join(F.broadcast(parent), "parent").select(
        "child", "parent", (F.col("covered") / F.col("filled")).alias("coverage"),
        (F.col("shared") / F.col("values")).alias("used"), (F.col("filled") - F.col("covered")).alias("orphan_rows"))
    fitting = measured.where((F.col("coverage") >= least_coverage) & (F.col("used") > least_used))
    best = fitting.groupBy("child").agg(F.max("used").alias("used"))
    return fitting.join(best, ["child", "used"]).select(
        F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
        F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"),
        "coverage", "used", "orphan_rows")
