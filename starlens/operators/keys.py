"""Key operators: gap-free numbering, sentinel members and skew-aware dimension lookups."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.feature import Bucketizer

from starlens.session import partitions_for, shuffle_partitions

# A dimension side is broadcast only when it has at most this many rows (checked).
BROADCAST_ROWS = 2_000_000


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def range_bounds(df: DataFrame, key: str, buckets: int) -> list[float]:
    """Approximate quantile boundaries of a numeric column, strictly increasing."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    values = df.approxQuantile(key, probs, 1.0 / (buckets * 20))
    return sorted({float(v) for v in values if v is not None})


def with_range_bucket(df: DataFrame, key: str, bounds: Sequence[float], name: str) -> DataFrame:
    """Bucket number of ``key`` between fixed boundaries (binary search in the JVM).

    The boundaries are literals, so every evaluation of the plan, including a task
    retried after an executor loss, puts a row in the same bucket.
    """
    # Bucketizer needs at least one inner split; any value keeps the bucketing monotonic.
    splits = [-math.inf, *(bounds or [0.0]), math.inf]
    tmp = f"{name}__value"
    staged = df.withColumn(tmp, F.col(key).cast("double"))
    bucketizer = Bucketizer(splits=splits, inputCol=tmp, outputCol=name, handleInvalid="keep")
    bucketed = bucketizer.transform(staged).drop(tmp)
    # NULL keys sort first, so they belong to the first range.
    return bucketed.withColumn(name, F.coalesce(F.col(name).cast("int"), F.lit(0)))


def global_row_number(df: DataFrame, order_by: Sequence[str | Column], name: str,
                      start: int = 1, buckets: int | None = None, rows: int = 0) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in the order of ``order_by``.

    The first order column must be numeric. A window without ``partitionBy`` would pull
    the whole table into one task; instead rows are split into key ranges at approximate
    quantiles (fixed once, so the split is deterministic), numbered inside each range by a
    window partitioned on the range, and shifted by the row count of all earlier ranges.
    Those counts form a table with one row per range, the only thing broadcast. The
    result does not depend on the chosen boundaries. ``rows``, if known, is the size of ``df``:
    large tables get more ranges, each in a task of its own.
    """
    order_cols = _cols(order_by)
    first = order_by[0]
    if not isinstance(first, str):
        raise TypeError("the first order column must be given by name")
    n = buckets or partitions_for(df.sparkSession, rows)
    bounds = range_bounds(df.where(F.col(first).isNotNull()), first, n)
    bucketed = with_range_bucket(df, first, bounds, "__bucket")
    within = Window.partitionBy("__bucket").orderBy(*order_cols)
    apart = bucketed.repartitionById(n, "__bucket") if n > shuffle_partitions(df.sparkSession) else bucketed
    numbered = apart.withColumn("__rn", F.row_number().over(within))
    counts = bucketed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__bucket", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    joined = numbered.join(F.broadcast(offsets), "__bucket")
    number = F.col("__offset") + F.col("__rn") + F.lit(start - 1)
    return joined.withColumn(name, number.cast(T.LongType())).drop("__bucket", "__rn", "__offset")


def global_running_sum(df: DataFrame, order_by: str, weight: str, name: str,
                       buckets: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows up to and including this one in
    ``order_by`` order (which must be numeric and unique), computed range by range as in
    ``global_row_number``."""
    n = buckets or shuffle_partitions(df.sparkSession)
    bounds = range_bounds(df.where(F.col(order_by).isNotNull()), order_by, n)
    bucketed = with_range_bucket(df, order_by, bounds, "__bucket")
    within = (Window.partitionBy("__bucket").orderBy(order_by)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = bucketed.withColumn("__local", F.sum(weight).over(within))
    totals = bucketed.groupBy("__bucket").agg(F.sum(weight).alias("__total"))
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__bucket", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))
    joined = local.join(F.broadcast(offsets), "__bucket")
    return joined.withColumn(name, F.col("__offset") + F.col("__local")).drop("__bucket", "__local", "__offset")


def assign_surrogate_key(df: DataFrame, order_by: Sequence[str | Column] | str, name: str,
                         start: int = 1, rows: int = 0) -> DataFrame:
    """Surrogate key ``name``, gap-free from ``start``, in natural-key order, as first column."""
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    numbered = global_row_number(df, order, name, start, rows=rows)
    return numbered.select(name, *df.columns)


def add_unknown_member(dim: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Append the sentinel row: the given values, NULL in every other column."""
    spark = dim.sparkSession
    row = spark.range(1).select(*[
        F.lit(value).cast(dim.schema[column].dataType).alias(column) for column, value in values.items()
    ])
    return dim.unionByName(row, allowMissingColumns=True).select(*dim.columns)


def hot_keys(df: DataFrame, key: str, share: float) -> list:
    """Values of ``key`` that each hold more than ``share`` of the rows.

    One pass of Spark's frequent-items sketch finds every such value and some others; a
    second pass counts these candidates and drops the others. At most ``1 / share`` values
    can exceed that share.
    """
    found = df.select(key).stat.freqItems([key], share).first()
    candidates = [v for v in (found[0] if found else None) or [] if v is not None]
    if not candidates:
        return []
    rows = df.select(key).count()
    counted = df.where(F.col(key).isin(candidates)).groupBy(key).count()
    return [r[0] for r in counted.where(F.col("count") > share * rows).collect()]


def join_dimension(fact: DataFrame, dim: DataFrame, fk: str, nk: str,
                   attrs: Mapping[str, str] | Sequence[str], *, dim_rows: int | None = None,
                   broadcast_rows: int = BROADCAST_ROWS, hot_share: float | None = None,
                   salt_buckets: int | None = None, salt_by: Sequence[str] | None = None,
                   keys_from: DataFrame | None = None) -> DataFrame:
    """Left-join dimension attributes onto every fact row by ``fact[fk] == dim[nk]``.

    ``dim[nk]`` must be unique. A dimension whose row count is checked to be at most
    ``broadcast_rows`` is broadcast and the fact is not shuffled. Otherwise both sides are
    shuffled on the key, and the rows of hot keys (values holding more than ``hot_share``
    of the fact) and of NULL keys are spread over ``salt_buckets`` salts, with the few hot
    dimension rows copied once per salt, so no reducer receives a whole hot key.
    Equality is plain: a NULL key matches nothing. Hot keys are looked for in ``keys_from``,
    rows with the same keys that cost less to read than those of a fact joined before.
    Partitions are as many as the rows of ``keys_from`` need and are all kept, so a task's memory
    follows neither the size of the fact nor how well rows compress.
    """
    if not isinstance(attrs, Mapping):
        attrs = {a: a for a in attrs}
    right = dim.select(F.col(nk).alias("__nk"), *[F.col(src).alias(out) for src, out in attrs.items()])
    right = right.where(F.col("__nk").isNotNull())
    if dim_rows is None:
        dim_rows = right.limit(broadcast_rows + 1).count()
    if dim_rows <= broadcast_rows:
        joined = fact.join(F.broadcast(right), fact[fk] == right["__nk"], "left")
        return joined.drop("__nk")

    keys_from = fact if keys_from is None else keys_from
    parts = partitions_for(fact.sparkSession, keys_from.count())
    share = hot_share or 1.0 / (4 * parts)
    buckets = salt_buckets or parts
    hot = hot_keys(keys_from, fk, share)
    key = F.col(fk)
    spread = key.isNull() | (key.isin(hot) if hot else F.lit(False))
    salt_src = _cols(salt_by or fact.columns)
    fact_s = fact.withColumn(
        "__fsalt", F.when(spread, F.pmod(F.xxhash64(*salt_src), F.lit(buckets))).otherwise(F.lit(0)).cast("int"))
    one = F.array(F.lit(0))
    copies = F.when(F.col("__nk").isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(one) if hot else one
    fact_s = fact_s.repartition(parts, fk, "__fsalt")
    # Exploded even if all are 0: a constant would drop out of the join keys, and with it the spread of NULL keys.
    right_s = right.withColumn("__dsalt", F.explode(copies))
    cond = (fact_s[fk] == right_s["__nk"]) & (fact_s["__fsalt"] == right_s["__dsalt"])
    # Without the hint, a large dimension whose keys compress well would still be broadcast to every task.
    return fact_s.join(right_s.hint("merge"), cond, "left").drop("__nk", "__fsalt", "__dsalt")


def lookup_dimension_key(fact: DataFrame, dim: DataFrame, fk: str, nk: str, sk: str,
                         out: str | None = None, default: int = 0, **options) -> DataFrame:
    """Replace a natural key by the dimension's surrogate key; NULL and orphan keys get
    ``default`` (the Unknown member)."""
    out = out or sk
    joined = join_dimension(fact, dim, fk, nk, {sk: "__sk"}, **options)
    return joined.withColumn(out, F.coalesce(F.col("__sk"), F.lit(default)).cast(T.LongType())).drop("__sk")
