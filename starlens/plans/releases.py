"""Named releases of the star, and what changed between two of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.frames import unpivot_structs
from starlens.plans.analytics import kpis
from starlens.plans.audit import run_audit
from starlens.plans.star import Star, read_star
from starlens.sources.tables import find_version

VALUE = "decimal(38,2)"


def read_release(spark: SparkSession, root: str, name: str) -> Star:
    """The star published under ``root`` as release ``name``."""
    version = find_version(spark, root, release=name)
    if version is None:
        raise FileNotFoundError(f"no release {name!r} under {root}")
    return read_star(spark, root, version)


def release_figures(star: Star, as_of: dt.date) -> DataFrame:
    """``table_name``, ``measure`` and ``value`` of the headline figures and the 24 checks."""
    headline = kpis(star)
    entries = [(F.lit("kpis"), F.lit(name), F.col(name).cast(VALUE)) for name in headline.columns]
    checks = run_audit(star, as_of).select(
        "table_name", F.col("check_name").alias("measure"), F.col("affected").cast(VALUE).alias("value"))
    return unpivot_structs(headline, entries, ["table_name", "measure", "value"]).unionByName(checks)


def compare_releases(spark: SparkSession, root: str, before: tuple[str, dt.date], after: tuple[str, dt.date]) -> DataFrame:
    """Every figure of two releases, each a name with its audit date, and how it changed."""
    old, new = (release_figures(read_release(spark, root, name), as_of) for name, as_of in (before, after))
    both = old.withColumnRenamed("value", "value_before").join(
        new.withColumnRenamed("value", "value_after"), ["table_name", "measure"])
    return both.withColumn("change", (F.col("value_after") - F.col("value_before")).cast(VALUE))
