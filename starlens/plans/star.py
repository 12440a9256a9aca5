"""Star-schema build: calendar, customer and product dimensions, the order-line fact,
constraint validation and the validated, atomic publish of all four tables.

Two loader profiles exist. ``clean`` strips name parts and leaves calendar names unpadded;
``padded`` follows the SQL loader: names padded to nine characters, a looser full-name
rule and a fuller Unknown customer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions.columns import (
    count_if,
    date_key,
    full_name_clean,
    full_name_padded,
    line_total,
)
from starlens.operators.frames import row_counts, table_row_counts
from starlens.operators.keys import add_unknown_member, assign_surrogate_key, lookup_dimension_key
from starlens.session import partitions_for
from starlens.sources.readers import Sources
from starlens.sources.tables import commit_version, current_version, new_version, stage_tables

PROFILES = ("clean", "padded")
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2031, 12, 31)
NO_DATE_KEY = -1
UNKNOWN_KEY = 0
LINE_TOTAL_PRECISION = 18

STAR_TABLES = ("dim_date", "dim_customer", "dim_product", "fact_orders")

# Physical layout of each published table: rows range-clustered and sorted by these
# columns so that Parquet min/max statistics prune scans filtered on them.
STAR_LAYOUT = {
    "dim_date": ("year", "month_number"),
    "dim_customer": ("country", "customer_sk"),
    "dim_product": ("category", "product_sk"),
    "fact_orders": ("date_sk", "customer_sk", "product_sk"),
}


def _check_profile(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, got {profile!r}")


def build_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                   profile: str = "clean") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, plus the No Date member (-1).

    Sunday is day 1 of the week, weeks are ISO weeks while ``year`` stays the calendar
    year, and Saturday and Sunday are weekend days. The padded profile pads day and month
    names with spaces to nine characters.
    """
    _check_profile(profile)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    d = F.col("full_date")
    day_name = F.date_format(d, "EEEE")
    month_name = F.date_format(d, "MMMM")
    if profile == "padded":
        day_name = F.rpad(day_name, 9, " ")
        month_name = F.rpad(month_name, 9, " ")
    small = T.ShortType()
    dim = days.select(
        date_key(d).alias("date_sk"),
        d.alias("full_date"),
        F.dayofweek(d).cast(small).alias("day_of_week"),
        day_name.alias("day_name"),
        F.dayofmonth(d).cast(small).alias("day_of_month"),
        F.dayofyear(d).cast(small).alias("day_of_year"),
        F.weekofyear(d).cast(small).alias("week_of_year"),
        F.month(d).cast(small).alias("month_number"),
        month_name.alias("month_name"),
        F.quarter(d).cast(small).alias("quarter"),
        F.year(d).cast(small).alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )
    return add_unknown_member(dim, {"date_sk": NO_DATE_KEY, "day_name": "No Date", "month_name": "No Date"})


def _keyed(source: DataFrame, name: str, numbered: bool) -> DataFrame:
    """Number the members, or give all of them key 1 for readers that only skip Unknown."""
    return assign_surrogate_key(source, "id", name) if numbered else source.withColumn(name, F.lit(1).cast("long"))


def build_dim_customer(customers: DataFrame, profile: str = "clean", numbered: bool = True) -> DataFrame:
    """Every source customer with a gap-free key in ascending id, plus Unknown (key 0).

    Attributes are copied unchanged: no cleaning and no de-duplication.
    """
    _check_profile(profile)
    name_rule = full_name_clean if profile == "clean" else full_name_padded
    keyed = _keyed(customers, "customer_sk", numbered)
    dim = keyed.select(
        "customer_sk",
        F.col("id").alias("customer_id"),
        "first_name",
        "last_name",
        name_rule("first_name", "last_name").alias("full_name"),
        "email", "phone", "birthdate", "signup_date", "country",
    )
    sentinel = {"customer_sk": UNKNOWN_KEY, "full_name": "Unknown"}
    if profile == "padded":
        sentinel.update(first_name="Unknown", last_name="Unknown")
    return add_unknown_member(dim, sentinel)


def build_dim_product(products: DataFrame, numbered: bool = True) -> DataFrame:
    """Every source product with a gap-free key in ascending id, plus Unknown Product (key 0)."""
    keyed = _keyed(products, "product_sk", numbered)
    dim = keyed.select(
        "product_sk",
        F.col("id").alias("product_id"),
        "sku", "name", "category",
        F.col("price").alias("list_price"),
        "stock",
    )
    return add_unknown_member(dim, {"product_sk": UNKNOWN_KEY, "sku": "UNKNOWN",
                                    "name": "Unknown Product", "category": "Unknown"})


# Fact keys that need a dimension; a query that reads fewer leaves the other lookups out.
LOOKUPS = ("customer_sk", "product_sk")


def fact_row(orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, *,
             customer_rows: int | None = None, product_rows: int | None = None,
             id_col: str = "id", lookups: Sequence[str] = LOOKUPS, keys_from: DataFrame | None = None) -> DataFrame:
    """Fact columns for order lines: surrogate keys looked up (0 for NULL or unmatched
    keys), date key computed (-1 for no date) and the exact line total.

    Lines keep all other columns of ``orders``; the order line id becomes ``order_id``.
    Only the keys named by ``lookups`` are looked up. ``keys_from`` are the same lines as
    they are stored, if ``orders`` took work to make.
    """
    lines = orders.withColumnRenamed(id_col, "order_id")
    keys_from = orders if keys_from is None else keys_from
    if "customer_sk" in lookups:
        lines = lookup_dimension_key(lines, dim_customer, "customer_id", "customer_id", "customer_sk",
                                     dim_rows=customer_rows, salt_by=["order_id"], keys_from=keys_from)
    if "product_sk" in lookups:
        lines = lookup_dimension_key(lines, dim_product, "product_id", "product_id", "product_sk",
                                     dim_rows=product_rows, salt_by=["order_id"], keys_from=keys_from)
    return (lines
            .withColumn("date_sk", F.col("date_sk") if "date_sk" in orders.columns else date_key("ordered_at"))
            .withColumn("line_total", line_total("quantity", "unit_price", LINE_TOTAL_PRECISION)))


FACT_COLUMNS = ["order_sk", "order_id", "customer_sk", "product_sk", "date_sk",
                "quantity", "unit_price", "line_total"]


def build_fact_orders(orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, *,
                      customer_rows: int | None = None, product_rows: int | None = None,
                      numbered: bool = True, lookups: Sequence[str] = LOOKUPS, rows: int = 0) -> DataFrame:
    """Exactly one fact row per source line (``rows`` in all, if known), numbered 1..N in ascending line id.

    ``numbered=False`` leaves out ``order_sk`` for readers that never use it: the
    numbering is the only step of the fact that needs a global ordering of the lines.
    """
    dated = orders.withColumn("date_sk", date_key("ordered_at")).drop("ordered_at")  # a day is smaller to move
    keyed = assign_surrogate_key(dated, "id", "order_sk", rows=rows) if numbered else dated
    facts = fact_row(keyed, dim_customer, dim_product,
                     customer_rows=customer_rows, product_rows=product_rows, lookups=lookups, keys_from=orders)
    absent = {*LOOKUPS} - {*lookups} | (set() if numbered else {"order_sk"})
    return facts.select(*[c for c in FACT_COLUMNS if c not in absent])


@dataclass(frozen=True)
class Star:
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    fact_orders: DataFrame
    fact_rows: int = 0  # 0 if not known

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def build_star_frames(spark: SparkSession, sources: Sources, profile: str = "clean",
                      calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
                      numbered: bool = True, lookups: Sequence[str] = LOOKUPS, keys: bool = True) -> Star:
    """The four star tables as lazy DataFrames.

    The dimension sizes that decide between broadcast and shuffled lookups are the
    source row counts (plus the sentinel), which Parquet answers from file footers. A
    dimension is numbered and counted only if the fact looks its keys up; readers of
    attributes alone can leave the numbering out (``keys=False``).
    """
    _check_profile(profile)
    counted = {"customer_sk": sources.customers, "product_sk": sources.products, "order_sk": sources.orders}
    names = [*lookups, *(["order_sk"] if numbered else [])]
    rows = dict(zip(names, row_counts(*[counted[name] for name in names]))) if names else {}
    lines = rows.get("order_sk", 0)
    dim_customer = build_dim_customer(sources.customers, profile, keys and "customer_sk" in lookups)
    dim_product = build_dim_product(sources.products, keys and "product_sk" in lookups)
    fact = build_fact_orders(sources.orders, dim_customer, dim_product, customer_rows=rows.get("customer_sk", 0) + 1,
                             product_rows=rows.get("product_sk", 0) + 1, numbered=numbered, lookups=lookups, rows=lines)
    return Star(build_dim_date(spark, *calendar, profile=profile), dim_customer, dim_product, fact, lines)


def _pk_violations(df: DataFrame, key: str, rows: int = 0) -> DataFrame:
    # Nearly all keys differ, so only bare keys are moved, not counts of a first grouping.
    parts = partitions_for(df.sparkSession, rows)
    counts = df.select(key).repartition(parts, key).groupBy(key).count()
    bad = F.col(key).isNull() | (F.col("count") > 1)
    return counts.agg(F.coalesce(F.sum(F.when(bad, F.col("count"))), F.lit(0)).cast("long").alias("violations"))


def _fk_violations(fact: DataFrame, fk: str, dim: DataFrame, pk: str) -> DataFrame:
    # Pre-aggregate the fact to one row per key value before the anti join, so hot keys
    # (the Unknown member, big customers) cost one row each in the shuffle.
    per_key = fact.groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
    missing = per_key.join(dim.select(F.col(pk).alias(fk)), fk, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))


def validate_star(star: Star) -> DataFrame:
    """Violating rows per constraint: four primary keys (NULL or repeated), NOT NULL fact
    keys, and the three fact foreign keys. All eight rows are always present."""
    fact = star.fact_orders
    checks = [
        ("pk_dim_date", _pk_violations(star.dim_date, "date_sk")),
        ("pk_dim_customer", _pk_violations(star.dim_customer, "customer_sk")),
        ("pk_dim_product", _pk_violations(star.dim_product, "product_sk")),
        ("pk_fact_orders", _pk_violations(fact, "order_sk", star.fact_rows)),
        ("nn_fact_keys", fact.agg(count_if(
            F.col("order_id").isNull() | F.col("customer_sk").isNull()
            | F.col("product_sk").isNull() | F.col("date_sk").isNull()).alias("violations"))),
        ("fk_customer", _fk_violations(fact, "customer_sk", star.dim_customer, "customer_sk")),
        ("fk_product", _fk_violations(fact, "product_sk", star.dim_product, "product_sk")),
        ("fk_date", _fk_violations(fact, "date_sk", star.dim_date, "date_sk")),
    ]
    frames = [df.select(F.lit(name).alias("constraint_name"), F.col("violations")) for name, df in checks]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


class StarValidationError(RuntimeError):
    """The built star breaks a key constraint; nothing was published."""


def read_star(spark: SparkSession, root: str, version: str | None = None) -> Star:
    """The published star under ``root`` (its newest committed version by default)."""
    version = version or current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published star under {root}")
    return Star(*[spark.read.parquet(f"{root}/{version}/{name}") for name in STAR_TABLES])


def publish_star(spark: SparkSession, star: Star, root: str, extra: dict[str, DataFrame] | None = None,
                 release: str | None = None, made_from: str | None = None) -> tuple[str, Star]:
    """Stage the star, validate the staged tables, then commit all four together.

    ``release`` names the version for good; ``made_from`` notes the state of its sources.

    Validation reads the staged Parquet files (only key columns are scanned), so the star
    is computed once. A star with violations is never committed: readers keep seeing the
    previous version, and the staged files of this run are removed.
    """
    version = new_version()
    frames = {**star.tables(), **(extra or {})}
    stage_tables(root, version, frames, STAR_LAYOUT, {"fact_orders": star.fact_rows})
    staged = replace(read_star(spark, root, version), fact_rows=star.fact_rows)
    violations = [(r["constraint_name"], r["violations"]) for r in validate_star(staged).collect()]
    failed = [(name, n) for name, n in violations if n]
    if failed:
        _remove_staged(spark, f"{root}/{version}")
        raise StarValidationError(f"star violates constraints: {failed}")
    commit_version(spark, root, version, list(frames), release, made_from)
    return version, staged


def snapshot_star(spark: SparkSession, star: Star, root: str) -> Star:
    """Write the four tables once (no clustering, no validation) and read them back, so
    several results computed from them see one snapshot without recomputing the star."""
    version = new_version()
    stage_tables(root, version, star.tables())
    return read_star(spark, root, version)


def _remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a version folder this run staged but did not commit."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def star_row_counts(star: Star) -> DataFrame:
    """``(table_name, row_count)`` per star table, in build order."""
    return table_row_counts(star.tables())
