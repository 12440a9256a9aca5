"""Small frame-shaping operators used by reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def combine_one_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into one row, without a cross join.

    The rows are stacked (missing columns NULL) and folded with ``max``, which ignores the
    NULL padding and keeps a genuine NULL when a frame produced one.
    """
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    columns = []
    for frame in frames:
        columns.extend(frame.columns)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def unpivot_structs(row: DataFrame, entries: Sequence[Sequence[Column]], names: Sequence[str]) -> DataFrame:
    """Turn one aggregated row into several: one output row per entry of column values."""
    structs = [F.struct(*[value.alias(name) for value, name in zip(entry, names)]) for entry in entries]
    return row.select(F.inline(F.array(*structs)))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def row_counts(*frames: DataFrame) -> list[int]:
    """Row counts of several frames from one job (Parquet scans answer from footers)."""
    tagged = [f.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n") for i, f in enumerate(frames)]
    got = {r["i"]: r["n"] for r in union_all(tagged).collect()}
    return [got[i] for i in range(len(frames))]


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each named frame, in the given order, as one job."""
    frames = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return union_all(frames)
