"""As-of join: each event meets the state of its key that was in force at its time.

Events and states of a key are laid out in one sequence by time, and a running maximum
carries the newest state along it, so nothing is multiplied: an event costs one row whatever
the number of states. Keys that hold a large share of the events are cut into stretches of
time, each sequenced by its own task; what is in force when a stretch begins comes from a
summary with one row per (hot key, stretch), the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.keys import hot_keys, range_bounds, with_range_bucket
from starlens.session import shuffle_partitions


def micros(time: str | Column) -> Column:
    """A timestamp, with or without zone, as microseconds since 1970."""
    column = F.col(time) if isinstance(time, str) else time
    return F.unix_micros(column.cast("timestamp"))


def join_in_force(events: DataFrame, states: DataFrame, key: str, at: str, since: str, rank: str,
                  attrs: Sequence[str], *, hot_share: float | None = None, pieces: int | None = None) -> DataFrame:
    """Add ``rank`` and ``attrs`` of the state in force to every event.

    Of the states of an event's ``key`` whose ``since`` is NULL or not after ``at``, the one
    with the highest ``rank`` is in force. An event without a time meets the highest of all
    states. Events with a NULL key, or before any state, get NULLs. Both times are numbers.
    """
    packed = F.struct(F.col(rank), *[F.col(name) for name in attrs])
    # Events without a key meet nothing, so they need no place in a sequence.
    loose = events.where(F.col(key).isNull())
    rows = events.where(F.col(key).isNotNull()).select(
        F.struct(*events.columns).alias("__event"), F.col(key).alias("__key"), F.col(at).isNull().alias("__late"),
        F.col(at).alias("__at"))
    held = states.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__key"), F.lit(False).alias("__late"), F.col(since).alias("__at"), packed.alias("__state"))
    both = held.unionByName(rows, allowMissingColumns=True)

    parts = shuffle_partitions(events.sparkSession)
    hot = hot_keys(rows, "__key", hot_share or 1.0 / (4 * parts))
    is_hot = F.col("__key").isin(hot) if hot else F.lit(False)
    both = both.withColumn("__piece", F.lit(0))
    if hot:
        bounds = range_bounds(rows.where(is_hot & F.col("__at").isNotNull()), "__at", pieces or parts)
        both = with_range_bucket(both.drop("__piece"), "__at", bounds, "__piece").withColumn(
            "__piece", F.when(~is_hot, 0).when(F.col("__late"), len(bounds) + 1).otherwise(F.col("__piece")))
    # A state comes before events of the same time.
    order = [F.col("__late"), F.col("__at").asc_nulls_first(), F.col("__event").isNotNull()]
    upto = Window.partitionBy("__key", "__piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("__found", F.max("__state").over(upto)).where(F.col("__event").isNotNull())
    if hot:
        before = Window.partitionBy("__key").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
        carried = (both.where(is_hot).groupBy("__key", "__piece").agg(F.max("__state").alias("__last"))
                   .select("__key", "__piece", F.max("__last").over(before).alias("__carried")))
        # Bounded by the hot keys times the pieces.
        found = found.join(F.broadcast(carried), ["__key", "__piece"], "left").withColumn(
            "__found", F.greatest("__found", "__carried"))
    out = found.select("__event.*", *[F.col(f"__found.{name}").alias(name) for name in (rank, *attrs)])
    return out.unionByName(loose, allowMissingColumns=True)
