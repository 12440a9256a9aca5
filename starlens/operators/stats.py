"""Distributed statistics: exact quantiles by ranking, moments and clipping.

An exact percentile aggregate keeps every distinct value of the column in one buffer and
merges them in one task. Here values are first reduced to ``(value, count)`` pairs, then
the running count in value order is computed range by range (as in
``global_row_number``), and only the few pairs covering the wanted ranks reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.keys import range_bounds, with_range_bucket
from starlens.session import shuffle_partitions, work_root


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """``(value, n)`` for the non-NULL values of ``column`` as doubles."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("double").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))


def running_counts(counts: DataFrame, buckets: int | None = None) -> DataFrame:
    """Add ``upto``: the number of values at most ``value`` (a running sum of ``n``)."""
    parts = buckets or shuffle_partitions(counts.sparkSession)
    bounds = range_bounds(counts, "value", parts)
    bucketed = with_range_bucket(counts, "value", bounds, "__bucket")
    within = (Window.partitionBy("__bucket").orderBy("value")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = bucketed.withColumn("__local", F.sum("n").over(within))
    totals = bucketed.groupBy("__bucket").agg(F.sum("n").alias("__total"))
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__bucket", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))
    return (local.join(F.broadcast(offsets), "__bucket")
                 .withColumn("upto", F.col("__offset") + F.col("__local"))
                 .drop("__bucket", "__local", "__offset"))


def values_at_ranks(counts: DataFrame, ranks: Sequence[int]) -> dict[int, float]:
    """Value holding each 0-based rank in ascending order (bounded: one row per rank)."""
    ranks = sorted(set(int(r) for r in ranks))
    if not ranks:
        return {}
    cum = running_counts(counts)
    hit = None
    for r in ranks:
        cond = (F.col("upto") - F.col("n") <= r) & (F.col("upto") > r)
        hit = cond if hit is None else hit | cond
    rows = cum.where(hit).select("value", "n", "upto").collect()
    out = {}
    for r in ranks:
        for row in rows:
            if row["upto"] - row["n"] <= r < row["upto"]:
                out[r] = row["value"]
                break
    return out


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> tuple[int, list[float | None]]:
    """Exact quantiles with linear interpolation at position ``p * (n - 1)``.

    Returns the number of non-NULL values and one quantile per probability (None when
    there are no values).
    """
    counts = value_counts(df, column)
    n = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    if n == 0:
        return 0, [None for _ in probs]
    wanted = []
    for p in probs:
        pos = p * (n - 1)
        wanted += [math.floor(pos), math.ceil(pos)]
    at = values_at_ranks(counts, wanted)
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        out.append(at[lo] + (at[hi] - at[lo]) * (pos - lo))
    return n, out


def moments(counts: DataFrame, keep=None) -> tuple[int, float | None, float | None]:
    """Count, mean and sample standard deviation of the values passing ``keep``.

    Two passes over the ``(value, n)`` pairs (mean, then squared deviations) keep the
    variance accurate where a one-pass sum of squares would cancel.
    """
    kept = counts if keep is None else counts.where(keep)
    row = kept.agg(F.sum("n").alias("k"), F.sum(F.col("value") * F.col("n")).alias("s")).first()
    k = row["k"] or 0
    if k == 0:
        return 0, None, None
    mean = row["s"] / k
    if k < 2:
        return k, mean, None
    ss = kept.agg(F.sum(F.col("n") * (F.col("value") - F.lit(mean)) ** 2)).first()[0]
    return k, mean, math.sqrt(ss / (k - 1))


def sigma_clip(counts: DataFrame, sigmas: float = 3.0) -> tuple[int, int, float | None, float | None]:
    """Repeated clipping: drop values farther than ``sigmas`` standard deviations from the
    mean of the kept values until a round drops nothing.

    ``counts`` holds ``(value, n)`` pairs and is checkpointed once, so each round is one
    small aggregation over the pairs still kept. Returns (rounds that dropped values,
    kept count, mean, stddev).
    """
    work_root(counts.sparkSession)
    counts = counts.checkpoint()
    keep = None
    k, mean, sd = moments(counts)
    rounds = 0
    while sd is not None:
        cond = F.abs(F.col("value") - F.lit(mean)) <= F.lit(sigmas * sd)
        new_keep = cond if keep is None else keep & cond
        k2, mean2, sd2 = moments(counts, new_keep)
        if k2 == k:
            break
        rounds += 1
        keep, k, mean, sd = new_keep, k2, mean2, sd2
    return rounds, k, mean, sd
