"""Keyed tables that store only what changes.

A table is a base layer with all rows and further layers with changed ones. A row carries the
rank of the change that set it and whether that change deleted it; of the rows that share a
key, the one with the highest rank counts. Storing a change thus writes the changed rows and
leaves every other file alone, and storing it twice changes nothing.

Layers are merged before they grow many, and the base is written again once the changes reach
a set share of it, so reads stay as fast however old the table is. A layer counts only from
when a record lists it, after it is fully written: a stop at any time, in a merge too, leaves
the table as it was before. Replaced layers stay in place for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.operators.frames import union_all

RANK, DELETED = "__rank", "__deleted"
RECORDS = "_layers"
MOST_LAYERS = 8  # change layers kept apart
BASE_SHARE = 0.25  # the base is written again when changes hold this share of its rows

_RECORD = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("layers", T.ArrayType(T.StructType([
        T.StructField("path", T.StringType()), T.StructField("rows", T.LongType())]))),
])


def _last_record(spark: SparkSession, root: str) -> tuple[int, list[tuple[str, int]]]:
    """The number of the last record and the layers it lists, base first; none for a new table."""
    try:
        row = spark.read.schema(_RECORD).json(f"{root}/{RECORDS}").agg(F.max(F.struct("number", "layers"))).first()[0]
    except Exception as exc:  # no table yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return 0, []
        raise
    return (row.number, [tuple(layer) for layer in row.layers]) if row else (0, [])


def _record(spark: SparkSession, root: str, layers: Sequence[tuple[str, int]]) -> None:
    number = _last_record(spark, root)[0] + 1
    spark.createDataFrame([(number, list(layers))], _RECORD).coalesce(1).write.mode("append").json(f"{root}/{RECORDS}")


def _write_layer(rows: DataFrame, root: str) -> tuple[str, int]:
    """Store rows as a layer that no record lists yet."""
    path = f"{root}/layer-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return path, rows.sparkSession.read.parquet(path).count()


def _newest(rows: DataFrame, key: str) -> DataFrame:
    """The row with the highest rank of each key."""
    others = [name for name in rows.columns if name != key]
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*others), RANK).alias("__row"))
    return newest.select(*[F.col(key) if name == key else F.col(f"__row.`{name}`").alias(name) for name in rows.columns])


def _joined(spark: SparkSession, layers: Sequence[tuple[str, int]], key: str) -> DataFrame:
    """The newest row of every key over the given layers, deleted ones included.

    The first layer's rows are only looked up among the changed keys, not grouped.
    """
    frames = [spark.read.parquet(path) for path, _ in layers]
    base = frames[0]
    if len(frames) == 1:
        return base
    changes = _newest(union_all(frames[1:]), key)
    # Changes stored again after a merge can be older than what the base holds.
    outdated = changes.join(base.select(key, F.col(RANK).alias("__held")), key).where(F.col(RANK) < F.col("__held"))
    newer = changes.join(outdated.select(key), key, "left_anti").select(*base.columns)
    return base.join(newer.select(key), key, "left_anti").select(*base.columns).unionByName(newer)


def table_exists(spark: SparkSession, root: str) -> bool:
    return bool(_last_record(spark, root)[1])


def create_table(rows: DataFrame, root: str) -> None:
    """Store ``rows``, one per key, as the table's base; anything later replaces them."""
    base = rows.withColumn(RANK, F.lit(-1).cast("long")).withColumn(DELETED, F.lit(False))
    _record(rows.sparkSession, root, [_write_layer(base, root)])


def store_changes(changes: DataFrame, root: str, key: str, rank: str, deleted: str | None = None) -> None:
    """Add changed, new and deleted rows; ``rank`` grows from one change of a key to the next.

    ``changes`` has the table's columns, whose values don't matter where ``deleted`` is true.
    """
    spark = changes.sparkSession
    layers = _last_record(spark, root)[1]
    columns = spark.read.parquet(layers[0][0]).columns
    ranked = changes.withColumn(RANK, F.col(rank).cast("long")).withColumn(
        DELETED, F.coalesce(F.col(deleted), F.lit(False)) if deleted else F.lit(False))
    layers.append(_write_layer(_newest(ranked.select(*columns), key), root))
    _record(spark, root, layers)
    if len(layers) - 1 > MOST_LAYERS or sum(rows for _, rows in layers[1:]) > BASE_SHARE * layers[0][1]:
        compact(spark, root, key)


def compact(spark: SparkSession, root: str, key: str) -> None:
    """Merge the change layers, into the base if they hold a large enough share of it."""
    layers = _last_record(spark, root)[1]
    if len(layers) < 2:
        return
    if sum(rows for _, rows in layers[1:]) > BASE_SHARE * layers[0][1]:
        merged = [_write_layer(_joined(spark, layers, key), root)]
    else:
        changes = _newest(union_all([spark.read.parquet(path) for path, _ in layers[1:]]), key)
        merged = [layers[0], _write_layer(changes, root)]
    _record(spark, root, merged)


def read_table(spark: SparkSession, root: str, key: str) -> DataFrame:
    """The table's current rows."""
    layers = _last_record(spark, root)[1]
    if not layers:
        raise FileNotFoundError(f"no table under {root}")
    return _joined(spark, layers, key).where(~F.col(DELETED)).drop(RANK, DELETED)
