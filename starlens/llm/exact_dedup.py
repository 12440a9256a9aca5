"""Exact de-duplication with a heavy-hitter split.

Texts are compared by SHA-256 digest. A Misra-Gries summary finds the digests that may
each hold more than a given share of all rows; counting those few candidates exactly
gives their verified winners (the row that stays). The winners, at most ``1 / share``
rows, are broadcast, so copies of a very common text are settled where they are read.
All other digests are shuffled, and none of them fills a task.

Null texts count as empty. Of equal texts the row with the largest id stays, null ids
being smallest; of rows equal in id and text too, any one stays. An empty table gives an
empty result. Other columns are never looked at and keep their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.llm.tables import read, stage

HOT_SHARE = 0.002


def text_digest(text: str):
    """Lowercase hexadecimal SHA-256 of the UTF-8 text."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def frequent_digests(digests: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """Winner and group size of every digest that holds more than ``share`` of the rows.

    ``digests`` has ``digest``, ``id`` and ``row``, a number that tells equal rows apart.
    """
    summary = digests.select("digest").stat.freqItems(["digest"], share).first()
    candidates = [d for d in (summary[0] or []) if d is not None] if summary else []
    counted = digests.where(F.col("digest").isin(candidates)).groupBy("digest").agg(
        F.max(F.struct("id", "row")).alias("winner"), F.count(F.lit(1)).alias("size"))
    return counted.where(F.col("size") > 1)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                share: float = HOT_SHARE) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Returns the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    digests = stage(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest"),
                                F.monotonically_increasing_id().alias("row")), "exact-dedup")
    frequent = stage(frequent_digests(digests, share), "exact-dedup-frequent")
    tagged = digests.join(F.broadcast(frequent), "digest", "left")
    group = Window.partitionBy("digest")
    rest = (tagged.where(F.col("size").isNull())
            .withColumn("winner", F.max(F.struct("id", "row")).over(group))
            .withColumn("size", F.count(F.lit(1)).over(group)))
    settled = tagged.where(F.col("size").isNotNull()).unionByName(rest)
    return settled.select(
        F.col("id").alias(id_col), F.col("winner.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("winner.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                share: float = HOT_SHARE) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged.

    Losing copies of frequent texts are removed before the only shuffle.
    """
    tagged = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"),
                         text_digest(text_col).alias("digest"))
    digests = stage(tagged.select("id", "digest", F.lit(0).alias("row")), "exact-dedup")
    frequent = stage(frequent_digests(digests, share), "exact-dedup-frequent")
    winners = frequent.select("digest", F.struct("winner.id").alias("winner"))
    remaining = (tagged.join(F.broadcast(winners), "digest", "left")
                 .where(F.col("winner").isNull() | F.col("id").eqNullSafe(F.col("winner.id"))))
    rank = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last()))
    return remaining.withColumn("rank", rank).where("rank = 1").select("doc.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The de-duplication report over the whole ``documents`` table of ``folder``."""
    return find_copies(read(spark, folder, "documents"))
