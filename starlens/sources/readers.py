"""Reading source tables under their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.sources.schemas import SOURCE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables.

    Tables with a declared schema are read under it and conformed to it, so a file with
    extra columns or narrower types still yields the declared columns and types; other
    tables are read as stored.
    """
    path = table_path(folder, name)
    schema = SOURCE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.parquet(path)
    return conform_schema(df, schema)


def read_stored(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Tables by name exactly as stored, with undeclared columns and their own types."""
    return {name: spark.read.parquet(table_path(folder, name)) for name in names}


def conform_schema(df: DataFrame, schema, defaults: Mapping[str, Column] | None = None,
                   max_lengths: Mapping[str, int] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: declared columns, in order, cast to declared types.

    Casts run in ANSI mode, so a value that does not fit (numeric overflow, a bad date)
    fails the load instead of turning into NULL; decimals are rounded to their declared
    scale. A declared column missing from ``df`` takes its entry in ``defaults`` (for
    example the load time for a creation timestamp) or NULL. With ``max_lengths`` the
    load is strict: a string longer than its declared length fails it.
    """
    present = set(df.columns)
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
        else:
            col = defaults.get(field.name, F.lit(None)).cast(field.dataType)
        limit = (max_lengths or {}).get(field.name)
        if limit is not None:
            too_long = F.length(col) > F.lit(limit)
            col = F.when(too_long, F.raise_error(
                F.concat(F.lit(f"{field.name} longer than {limit} characters: "), col))).otherwise(col)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def scan_jdbc(spark: SparkSession, url: str, table: str, schema, partition_column: str = "id",
              lower_bound: int | None = None, upper_bound: int | None = None, partitions: int = 64,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a source table from a database in parallel, conformed to its declared schema.

    Rows are split into ``partitions`` ranges of ``partition_column`` between the bounds,
    each read by its own task; the database driver must be on the classpath.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(partitions)))
    return conform_schema(reader.load(), schema)


@dataclass(frozen=True)
class Sources:
    """The three retail source tables."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame


def read_sources(spark: SparkSession, folder: str) -> Sources:
    return Sources(
        customers=scan_source(spark, folder, "src_customers"),
        products=scan_source(spark, folder, "src_products"),
        orders=scan_source(spark, folder, "src_orders"),
    )
