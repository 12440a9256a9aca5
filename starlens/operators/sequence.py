"""Per-key sequences (position, previous and next values) that split hot keys.

A window partitioned by key hands all rows of a key to one task. Here rows of hot keys
(values holding more than a set share of the rows; a bounded list) are further split
into ranges of the order column; each range is sequenced by its own window, and the
ranges of one key are stitched together with a summary of one row per (hot key, range)
— a table bounded by the number of hot keys times the number of ranges, which is the
only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.keys import hot_keys, range_bounds, with_range_bucket
from starlens.session import shuffle_partitions


def keyed_sequence(df: DataFrame, key: str, order: str, values: Sequence[str], *,
                   hot_share: float | None = None, pieces: int | None = None) -> DataFrame:
    """Add, per row, within its key in ``order`` order (NULLs first):

    - ``__pos``: the 1-based position;
    - ``__prev_<v>`` and ``__next_<v>`` for each column ``v`` of ``values``: that column
      on the previous and next row of the same key (NULL at the ends);
    - ``__has_next``: whether a next row exists.

    ``order`` must be numeric and should be unique within a key.
    """
    parts = shuffle_partitions(df.sparkSession)
    share = hot_share or 1.0 / (4 * parts)
    hot = hot_keys(df, key, share)
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    if hot:
        bounds = range_bounds(df.where(is_hot & F.col(order).isNotNull()), order, pieces or parts)
        staged = with_range_bucket(df, order, bounds, "__piece")
        staged = staged.withColumn("__piece", F.when(is_hot, F.col("__piece")).otherwise(F.lit(0)))
    else:
        staged = df.withColumn("__piece", F.lit(0))

    w = Window.partitionBy(key, "__piece").orderBy(F.col(order).asc_nulls_first())
    local = staged.withColumn("__lpos", F.row_number().over(w))
    local = local.withColumn("__lhas_next", F.lead(F.lit(1)).over(w).isNotNull())
    for v in values:
        local = local.withColumn(f"__lprev_{v}", F.lag(v).over(w)).withColumn(f"__lnext_{v}", F.lead(v).over(w))

    if not hot:
        out = local.withColumn("__pos", F.col("__lpos").cast("long")).withColumn("__has_next", F.col("__lhas_next"))
        for v in values:
            out = out.withColumnRenamed(f"__lprev_{v}", f"__prev_{v}").withColumnRenamed(f"__lnext_{v}", f"__next_{v}")
        return out.drop("__piece", "__lpos", "__lhas_next")

    # One row per (hot key, piece): row count, first and last values.
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    ordered = F.coalesce(F.col(order).cast("double"), F.lit(float("-inf")))
    summary = (staged.where(is_hot).groupBy(key, "__piece").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min_by(packed, ordered).alias("__first"),
        F.max_by(packed, ordered).alias("__last")))
    ws = Window.partitionBy(key).orderBy("__piece")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        key, "__piece",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.lag("__last").over(ws).alias("__prev_last"),
        F.lead("__first").over(ws).alias("__next_first"))
    # Bounded by the hot keys times the pieces.
    joined = local.join(F.broadcast(summary), [key, "__piece"], "left")
    out = joined.withColumn("__pos", (F.col("__lpos") + F.coalesce("__offset", F.lit(0))).cast("long"))
    out = out.withColumn("__has_next", F.col("__lhas_next") | F.col("__next_first").isNotNull())
    for v in values:
        out = out.withColumn(f"__prev_{v}", F.when(F.col("__lpos") == 1, F.col(f"__prev_last.{v}"))
                             .otherwise(F.col(f"__lprev_{v}")))
        out = out.withColumn(f"__next_{v}", F.when(F.col("__lhas_next"), F.col(f"__lnext_{v}"))
                             .otherwise(F.col(f"__next_first.{v}")))
    drop = ["__piece", "__lpos", "__lhas_next", "__offset", "__prev_last", "__next_first"]
    drop += [f"__lprev_{v}" for v in values] + [f"__lnext_{v}" for v in values]
    return out.drop(*drop)
