"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target in words. A document's copies should then be the target over
the source's size, a fraction. Rounding every document on its own would miss the target
by chance; instead pairs of documents trade mass: a random transfer, unbiased and keeping
the pair's expected words, until one of the two is integral. The open one meets the next
document. Groups of ``FAN_IN`` documents leave one open document each, those meet in
groups again, and so on up a reduction tree, so a source of any size ends with a single
open document, and its words miss the target by at most that document's size.

Everything is DataFrame expressions. Draws are hashes of ids, so reruns agree. Null texts
have size 0; null sources form one source. Documents without words are taken 0 times.
Repeated rows count as documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.llm.tables import read, stage

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5
MOST_COPIES = 2.0
FAN_IN = 256
SEED = 11

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                   most: float = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``documents`` and ``target`` of every source.

    Sources in code-point order, null last, take the weights in turn. The targets share
    ``budget`` times all words by weight; none exceeds ``most`` times its source's size,
    and what is cut off goes to the others by weight. Filling sources in the order in
    which they reach their limit gives the common level without repeated resharing. The
    windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    everything = Window.partitionBy()
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = totals.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * most
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * budget - filled) / open_weight
    levels = ranked.withColumn("place", F.row_number().over(by_limit)).withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.struct("place", "level"))
    common = F.min(fits).over(everything)["level"]
    return levels.select("source", "source_size", "documents",
                         F.least(limit, F.coalesce(common * F.col("weight"), limit)).alias("target"))


def _draw(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` only."""
    return F.pmod(F.xxhash64(F.lit(SEED), *parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _trade(state: Column, new: Column) -> Column:
    """One pivotal step between the open document of ``state`` and a ``new`` one."""
    held = state["open"]
    a, p, b, q = held["size"], held["part"], new["size"], new["part"]
    up = F.least(a * (1 - p), b * q)
    down = F.least(a * p, b * (1 - q))
    first_up = _draw(held["id"], new["id"], new["size"]) * (up + down) < down
    held_closes = F.when(first_up, a * (1 - p) <= b * q).otherwise(a * p <= b * (1 - q))
    held_part = F.when(held_closes, F.when(first_up, 1.0).otherwise(0.0)).otherwise(
        F.when(first_up, p + b * q / a).otherwise(p - b * (1 - q) / a))
    new_part = F.when(held_closes, F.when(first_up, q - a * (1 - p) / b).otherwise(q + a * p / b)).otherwise(
        F.when(first_up, 0.0).otherwise(1.0))
    unit = lambda x: F.greatest(F.lit(0.0), F.least(F.lit(1.0), x))
    held_now = held.withField("part", unit(held_part))
    new_now = new.withField("part", unit(new_part))
    return F.struct(
        F.when(held_closes, new_now).otherwise(held_now).alias("open"),
        F.concat(state["closed"], F.array(F.when(held_closes, held_now).otherwise(new_now))).alias("closed"))


def round_copies(documents: DataFrame, largest: int, fan_in: int = FAN_IN) -> DataFrame:
    """Round ``part``, a fraction, to 0 or 1 for every document, source by source.

    ``documents`` has ``source``, ``documents`` (of the source), ``id``, ``size`` above 0
    and ``part``; ``largest`` is the largest number of documents in a source.
    """
    spread = F.floor(_draw(F.col("id"), F.col("size")) * F.ceil(F.col("documents") / fan_in)).cast("long")
    # Long documents trade first, so that the one left open is short.
    unit = F.struct(F.col("size").cast("double").alias("size"), "id", "part")
    level_rows = documents.select("source", spread.alias("group"), unit.alias("unit"))
    done = None
    for _ in range(1 + max(0, math.ceil(math.log(max(largest, 1), fan_in)))):
        groups = level_rows.groupBy("source", "group").agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
        none = F.slice("units", 1, 0)
        start = F.struct(F.col("units")[0].alias("open"), none.alias("closed"))
        rest = F.slice("units", 2, F.greatest(F.size("units") - 1, F.lit(0)))
        traded = groups.select("source", "group", F.aggregate(rest, start, _trade).alias("state"))
        traded = stage(traded, "mixing-level")
        closed = traded.select("source", F.explode("state.closed").alias("unit"))
        done = closed if done is None else done.unionByName(closed)
        level_rows = traded.select("source", F.floor(F.col("group") / fan_in).alias("group"),
                                   F.col("state.open").alias("unit"))
    last = F.col("unit").withField("part", F.when(_draw(F.col("unit.id")) < F.col("unit.part"), 1.0).otherwise(0.0))
    return done.unionByName(level_rows.select("source", last.alias("unit")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """How many words of each document the mix takes.

    Returns the id, ``size``, ``source_size``, ``target`` (both of the document's source)
    and ``taken``, the size times the copies.
    """
    sizes = stage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_count(text_col).alias("size")), "mixing-sizes")
    targets = stage(source_targets(sizes, weights, budget), "mixing-targets")
    largest = targets.agg(F.max("documents")).first()[0] or 0
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # One row per source: joined by hash, broadcast by Spark where it is small.
    planned = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
               .withColumn("whole", F.floor(wanted)).withColumn("part", wanted - F.floor(wanted)))
    rounded = round_copies(planned.where("size > 0"), largest)
    copies = rounded.select(F.col("unit.id").alias("id"), "source", F.col("unit.size").cast("long").alias("size"),
                            F.col("unit.part").alias("extra"))
    copies = copies.unionByName(sizes.where("size = 0").select("id", "source", "size", F.lit(0.0).alias("extra")))
    mixed = copies.join(targets, copies["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target",
                        (F.col("size") * (F.floor(wanted) + F.col("extra"))).cast("long").alias("taken"))


def apply_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
              weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """``docs`` with each document as often as the mix takes it, columns unchanged.

    Documents without words are left out. Rows that share an id each get a decision of
    their own.
    """
    mixed = mix_sources(docs, id_col, text_col, source_col, weights, budget)
    copies = (mixed.where("taken > 0").groupBy(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"))
              .agg(F.array_sort(F.collect_list(F.struct("size", (F.col("taken") / F.col("size")).cast("int")
                                                        .alias("times")))).alias("plan")))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), word_count(text_col).alias("size"),
                        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"))
    place = F.row_number().over(Window.partitionBy("key", "size").orderBy("key"))
    own = F.filter("plan", lambda x: x["size"] == F.col("size"))
    taken = keyed.join(copies, "key").withColumn("place", place).withColumn("own", own)
    return (taken.where(F.col("place") <= F.size("own"))
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("own")[F.col("place") - 1]["times"])))
            .select("doc.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the whole ``documents`` table of ``folder``."""
    return mix_sources(read(spark, folder, "documents"))
