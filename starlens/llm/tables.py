"""Reading input tables and staging intermediate ones for the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.sources.tables import stage


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")
