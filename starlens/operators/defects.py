"""Defect injection: reproducibly corrupt a share of any DataFrame's values.

Every choice is a hash draw of (seed, tag, row key), so it depends neither on
partitioning nor on row order, and a re-run or a retried task makes the same choice.
Defects of one column share one draw and take disjoint slices of it, so they are
mutually exclusive; a second, independent draw picks the corrupted value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions.columns import uniform
from starlens.operators.keys import global_running_sum, join_dimension


def _draws(seed: int, tag: str, key: str) -> tuple[Column, Column]:
    return uniform(seed, f"{tag}:choice", key), uniform(seed, f"{tag}:value", key)


def _replace(df: DataFrame, column: str, value: Column) -> DataFrame:
    return df.withColumn(column, value.cast(df.schema[column].dataType))


def inject_nulls(df: DataFrame, column: str, rate: float, key: str = "id", seed: int = 42,
                 offset: float = 0.0) -> DataFrame:
    """Replace the values of a ``rate`` share of rows with NULL."""
    u, _ = _draws(seed, f"nulls:{column}", key)
    chosen = (u >= offset) & (u < offset + rate)
    return _replace(df, column, F.when(~chosen, F.col(column)))


def corrupt_emails(df: DataFrame, column: str = "email", rate: float = 0.04, key: str = "id",
                   seed: int = 42) -> DataFrame:
    """Give a ``rate`` share of addresses containing '@' one of four faults, equally likely:
    '@' to '-at-', the domain removed (the '@' kept), '@' doubled, spaces around '@'."""
    u, v = _draws(seed, f"emails:{column}", key)
    c = F.col(column)
    eligible = c.isNotNull() & c.contains("@")
    broken = (F.when(v < 0.25, F.replace(c, F.lit("@"), F.lit("-at-")))
              .when(v < 0.5, F.concat(F.substring_index(c, "@", 1), F.lit("@")))
              .when(v < 0.75, F.replace(c, F.lit("@"), F.lit("@@")))
              .otherwise(F.replace(c, F.lit("@"), F.lit(" @ "))))
    return _replace(df, column, F.when(eligible & (u < rate), broken).otherwise(c))


def inject_outliers(df: DataFrame, column: str, rate: float, lo: int, hi: int, key: str = "id",
                    seed: int = 42) -> DataFrame:
    """Set a ``rate`` share of values to an integer drawn uniformly from ``lo..hi``."""
    u, v = _draws(seed, f"outliers:{column}", key)
    value = F.lit(lo) + F.floor(v * (hi - lo + 1))
    return _replace(df, column, F.when(u < rate, value).otherwise(F.col(column)))


def inject_range_errors(df: DataFrame, column: str, zero_rate: float, neg_rate: float,
                        neg_range: tuple[float, float], step: float = 1.0, key: str = "id",
                        seed: int = 42) -> DataFrame:
    """Set a ``zero_rate`` share of values to 0 and a disjoint ``neg_rate`` share to a value
    from ``neg_range`` in multiples of ``step`` (0.01 for money, 1 for counts)."""
    u, v = _draws(seed, f"range:{column}", key)
    lo, hi = neg_range
    steps = int(round((hi - lo) / step)) + 1
    negative = (F.lit(int(round(lo / step))) + F.floor(v * steps)) * F.lit(step)
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DecimalType):
        negative = (F.lit(int(round(lo / step))) + F.floor(v * steps)).cast("decimal(20,0)") * F.lit(step).cast(
            T.DecimalType(10, 2))
    value = (F.when(u < zero_rate, F.lit(0))
             .when(u < zero_rate + neg_rate, negative)
             .otherwise(F.col(column)))
    return _replace(df, column, value)


def inject_date_errors(df: DataFrame, column: str, future_rate: float, past_rate: float, key: str = "id",
                       seed: int = 42, future: dt.date = dt.date(2099, 12, 31),
                       past_start: dt.date = dt.date(1880, 1, 1), past_days: int = 3650) -> DataFrame:
    """Move a ``future_rate`` share of dates to ``future`` and a disjoint ``past_rate`` share
    to ``past_start`` plus 0 to ``past_days`` days."""
    u, v = _draws(seed, f"dates:{column}", key)
    past = F.date_add(F.lit(past_start), F.floor(v * (past_days + 1)).cast("int"))
    value = (F.when(u < future_rate, F.lit(future))
             .when(u < future_rate + past_rate, past)
             .otherwise(F.col(column)))
    return _replace(df, column, value)


def inject_orphans(df: DataFrame, column: str, rate: float, above: int, width: int = 10_000_000,
                   key: str = "id", seed: int = 42) -> DataFrame:
    """Point a ``rate`` share of foreign keys at ids above ``above`` (the largest parent id),
    which therefore match no parent."""
    u, v = _draws(seed, f"orphans:{column}", key)
    value = F.lit(above + 1) + F.floor(v * width)
    return _replace(df, column, F.when(u < rate, value).otherwise(F.col(column)))


def inject_price_drift(df: DataFrame, column: str, neg_rate: float, high_rate: float, key: str = "id",
                       seed: int = 42) -> DataFrame:
    """Multiply a ``neg_rate`` share of prices by a factor from -2 to -0.1 and a disjoint
    ``high_rate`` share by 5 to 20, rounding half away from zero to cents.

    The upper factor ends where the result would no longer fit the column's 10 digits."""
    u, v = _draws(seed, f"drift:{column}", key)
    factor4 = T.DecimalType(8, 4)
    flip = (F.lit(-2) + v * 1.9).cast(factor4)
    c = F.col(column)
    most = F.coalesce(F.try_divide(F.lit(99_999_999.99), F.abs(c.cast("double"))), F.lit(20.0))
    inflate = F.floor((F.lit(5) + v * (F.least(F.lit(20.0), most) - 5)) * 10_000) / 10_000
    inflate = inflate.cast(factor4)
    value = (F.when(u < neg_rate, F.round(c * flip, 2))
             .when(u < neg_rate + high_rate, F.round(c * inflate, 2))
             .otherwise(c))
    return _replace(df, column, value)


def inject_duplicates(df: DataFrame, column: str, rate: float, key: str = "id", seed: int = 42) -> DataFrame:
    """Copy into a ``rate`` share of rows the value of an earlier (smaller ``key``) row
    that was not chosen and has a non-NULL value; rows without such a row keep theirs.

    The donor is drawn uniformly among the earlier donors: a running count of donors in
    key order (computed range by range, no single-task window) gives each chosen row the
    number of donors before it and each donor its rank; the chosen rank is then looked
    up with a skew-aware join.
    """
    u, v = _draws(seed, f"duplicates:{column}", key)
    marked = df.withColumn("__chosen", u < rate)
    marked = marked.withColumn("__donor", (~F.col("__chosen") & F.col(column).isNotNull()).cast("long"))
    counted = global_running_sum(marked, key, "__donor", "__before")
    target = F.when(F.col("__chosen") & (F.col("__before") > 0), F.floor(v * F.col("__before")) + 1)
    counted = counted.withColumn("__target", target.cast("long"))
    donors = counted.where(F.col("__donor") == 1).select(F.col("__before").alias("__rank"),
                                                         F.col(column).alias("__value"))
    joined = join_dimension(counted, donors, "__target", "__rank", ["__value"], salt_by=[key])
    out = joined.withColumn(column, F.when(F.col("__value").isNotNull(), F.col("__value")).otherwise(F.col(column)))
    return out.select(*df.columns)
