"""Generic audit of any set of tables, and its retail defaults.

Seven steps: inventory (tables, columns, types, rows), NULL profile, repeated values of
columns meant to be unique, impossible values, statistical outliers, format checks and
cross-table checks (orphaned keys, price divergence). Each step is an operator over
DataFrames; ``audit_findings`` stacks them into one graded findings table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions.columns import EMAIL_PATTERN, SKU_PATTERN, count_if, digit_count
from starlens.operators.frames import union_all, unpivot_structs
from starlens.operators.keys import join_dimension
from starlens.operators.stats import exact_quantiles, sigma_clip, value_counts
from starlens.plans.star import UNKNOWN_KEY, Star
from starlens.sources.readers import Sources
from starlens.sources.schemas import DECLARED_LENGTHS

IQR_K = 1.5
Z_SIGMAS = 3.0
PHONE_DIGITS = (8, 15)
PRICE_TOLERANCE = 1


def source_tables(src: Sources) -> dict[str, DataFrame]:
    return {"src_customers": src.customers, "src_products": src.products, "src_orders": src.orders}


def type_name(dtype: T.DataType) -> str:
    return dtype.simpleString().lower()


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of every table: position, Spark SQL type and the table's rows.

    Columns and types come from the stored schemas; only the row counts touch data.
    """
    frames = []
    for name, df in tables.items():
        count = df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        entries = [(F.lit(name), F.lit(f.name), F.lit(i + 1), F.lit(type_name(f.dataType)), F.col("row_count"))
                   for i, f in enumerate(df.schema.fields)]
        frames.append(unpivot_structs(count, entries,
                                      ["table_name", "column_name", "ordinal", "data_type", "row_count"]))
    return union_all(frames)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count and rate of every column; one aggregation per table."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).cast("long").alias("__rows")]
        aggs += [count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
        row = df.agg(*aggs)
        entries = [(F.lit(name), F.lit(c), F.col(f"__n{i}"), F.col("__rows"),
                    F.try_divide(F.col(f"__n{i}").cast("double"), F.col("__rows").cast("double")))
                   for i, c in enumerate(df.columns)]
        frames.append(unpivot_structs(row, entries,
                                      ["table_name", "column_name", "null_count", "row_count", "null_rate"]))
    return union_all(frames)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark SQL type, rows, NULLs and exact distinct non-NULL values."""
    aggs = [F.count(F.lit(1)).cast("long").alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(count_if(F.col(c).isNull()).alias(f"__n{i}"))
        aggs.append(F.count_distinct(F.col(c)).cast("long").alias(f"__d{i}"))
    row = df.agg(*aggs)
    entries = [(F.lit(f.name), F.lit(type_name(f.dataType)), F.col("__rows"), F.col(f"__n{i}"), F.col(f"__d{i}"))
               for i, f in enumerate(df.schema.fields)]
    return unpivot_structs(row, entries, ["column_name", "data_type", "row_count", "null_count", "distinct_count"])


def duplicate_values(checks: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Repeated non-NULL values of each ``(table, frame, column)``, compared exactly."""
    frames = []
    for table, df, column in checks:
        repeated = (df.where(F.col(column).isNotNull()).groupBy(column).count()
                    .where(F.col("count") > 1))
        frames.append(repeated.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                      F.col(column).cast("string").alias("value"),
                                      F.col("count").cast("long").alias("occurrences")))
    return union_all(frames)


def retail_unique_columns(src: Sources) -> list[tuple[str, DataFrame, str]]:
    return [("src_customers", src.customers, "id"), ("src_customers", src.customers, "email"),
            ("src_products", src.products, "id"), ("src_products", src.products, "sku"),
            ("src_orders", src.orders, "id")]


def range_rules(as_of: dt.date) -> list[tuple[str, str, str, Column]]:
    """Default impossible-value rules: (table, column, rule, violation predicate)."""
    day_after = F.to_date(F.col("ordered_at")) > F.lit(as_of)
    return [
        ("src_customers", "birthdate", "too_old", F.col("birthdate") < F.lit(dt.date(1900, 1, 1))),
        ("src_customers", "birthdate", "future", F.col("birthdate") > F.lit(as_of)),
        ("src_customers", "signup_date", "future", F.col("signup_date") > F.lit(as_of)),
        ("src_products", "price", "negative", F.col("price") < 0),
        ("src_products", "stock", "negative", F.col("stock") < 0),
        ("src_orders", "quantity", "negative", F.col("quantity") < 0),
        ("src_orders", "unit_price", "negative", F.col("unit_price") < 0),
        ("src_orders", "ordered_at", "future", day_after),
    ]


def range_violations(tables: Mapping[str, DataFrame], rules: Sequence[tuple[str, str, str, Column]]) -> DataFrame:
    """Rows breaking each rule; all rules present, one aggregation per table."""
    frames = []
    for table in dict.fromkeys(r[0] for r in rules):
        mine = [r for r in rules if r[0] == table]
        row = tables[table].agg(*[count_if(pred).alias(f"__v{i}") for i, (_, _, _, pred) in enumerate(mine)])
        entries = [(F.lit(t), F.lit(c), F.lit(rule), F.col(f"__v{i}")) for i, (t, c, rule, _) in enumerate(mine)]
        frames.append(unpivot_structs(row, entries, ["table_name", "column_name", "rule", "violations"]))
    return union_all(frames)


def pattern_violations(checks: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Non-NULL values checked and those not matching the pattern, per check."""
    frames = []
    for table, df, column, pattern in checks:
        c = F.col(column)
        row = df.agg(count_if(c.isNotNull()).alias("checked"), count_if(~c.rlike(pattern)).alias("violations"))
        frames.append(row.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                 "checked", "violations"))
    return union_all(frames)


def retail_patterns(src: Sources) -> list[tuple[str, DataFrame, str, str]]:
    return [("src_customers", src.customers, "email", EMAIL_PATTERN),
            ("src_products", src.products, "sku", SKU_PATTERN)]


def phone_digit_violations(customers: DataFrame, column: str = "phone",
                           bounds: tuple[int, int] = PHONE_DIGITS) -> DataFrame:
    """Rows whose phone has fewer or more ASCII digits than the bounds allow."""
    digits = digit_count(column)
    lo, hi = bounds
    return (customers.where(F.col(column).isNotNull())
            .select("id", column, digits.cast("int").alias("digits"))
            .where((F.col("digits") < lo) | (F.col("digits") > hi)))


def orphan_keys(child: DataFrame, checks: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Non-NULL foreign key values with no parent row, with the lines carrying each.

    The child is reduced to one row per key value before the anti join, so a hot key
    costs one row per task, not one per line.
    """
    frames = []
    for fk, parent, pk in checks:
        per_key = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).cast("long").alias("lines"))
        missing = per_key.join(parent.select(F.col(pk).alias(fk)), fk, "left_anti")
        frames.append(missing.select(F.lit(fk).alias("column_name"), F.col(fk).alias("missing_key"), "lines"))
    return union_all(frames)


def retail_orphans(src: Sources) -> DataFrame:
    return orphan_keys(src.orders, [("customer_id", src.customers, "id"), ("product_id", src.products, "id")])


def value_divergence(orders: DataFrame, products: DataFrame, tolerance: float = PRICE_TOLERANCE) -> DataFrame:
    """Lines whose unit price differs from the product's list price by more than
    ``tolerance`` (strictly); lines without a matching product are absent."""
    priced = join_dimension(orders.select("id", "product_id", "unit_price"), products, "product_id", "id",
                            {"price": "list_price"}, salt_by=["id"])
    diff = (F.col("unit_price") - F.col("list_price"))
    return (priced.where(F.col("unit_price").isNotNull() & F.col("list_price").isNotNull())
            .where(F.abs(diff) > F.lit(tolerance))
            .select("id", "product_id", "unit_price", "list_price", diff.cast("decimal(11,2)").alias("difference")))


def numeric_columns(src: Sources) -> list[tuple[str, DataFrame, str]]:
    return [("src_products", src.products, "price"), ("src_orders", src.orders, "quantity"),
            ("src_orders", src.orders, "unit_price")]


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _per_column(columns, measure) -> list[tuple]:
    """Run ``measure`` for every column as concurrent Spark jobs, keeping column order."""
    with ThreadPoolExecutor(max_workers=max(1, len(columns))) as pool:
        return list(pool.map(lambda c: measure(*c), columns))


def statistical_outliers(columns: Sequence[tuple[str, DataFrame, str]], k: float = IQR_K) -> DataFrame:
    """IQR fences from exact quartiles (linear interpolation) and the values outside them.

    Quartiles are found by distributed ranking; the fences then become literals of one
    counting pass. Columns are measured as concurrent jobs.
    """
    def measure(table: str, df: DataFrame, column: str) -> tuple:
        n, (q1, q3) = exact_quantiles(df, column, [0.25, 0.75])
        if n == 0:
            return (table, column, 0, None, None, None, None, 0)
        lower, upper = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        x = F.col(column).cast("double")
        outliers = df.agg(count_if((x < F.lit(lower)) | (x > F.lit(upper)))).first()[0]
        return (table, column, n, q1, q3, lower, upper, outliers)

    return _rows(columns[0][1].sparkSession, _per_column(columns, measure),
                 "table_name string, column_name string, values bigint, q1 double, q3 double, "
                 "lower_fence double, upper_fence double, outliers bigint")


def approx_outlier_fences(columns: Sequence[tuple[str, DataFrame, str]], k: float = IQR_K,
                          accuracy: int = 10_000) -> DataFrame:
    """IQR fences from approximate quartiles (``percentile_approx``), counted in one pass.

    The quartiles come from mergeable sketches (rank error about 1/accuracy); fences and
    outlier counts follow exactly from the returned quartiles.
    """
    frames = []
    for table, df, column in columns:
        x = F.col(column).cast("double")
        q = df.agg(F.percentile_approx(x, [0.25, 0.75], accuracy).alias("q"),
                   F.count(x).cast("long").alias("values"))
        q = q.select("values", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
        q = q.select("values", "q1", "q3",
                     (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
                     (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper_fence"))
        fences = q.first()
        if fences["values"] == 0:
            out = 0
        else:
            out = df.agg(count_if((x < F.lit(fences["lower_fence"])) | (x > F.lit(fences["upper_fence"])))).first()[0]
        frames.append((table, column, fences["values"], fences["q1"], fences["q3"],
                       fences["lower_fence"], fences["upper_fence"], out))
    spark = columns[0][1].sparkSession
    return _rows(spark, frames, "table_name string, column_name string, values bigint, q1 double, q3 double, "
                                "lower_fence double, upper_fence double, outliers bigint")


def zscore_outliers(columns: Sequence[tuple[str, DataFrame, str]], sigmas: float = Z_SIGMAS) -> DataFrame:
    """Mean, sample standard deviation and the values more than ``sigmas`` deviations away.

    One pass for the moments and one counting pass with them as literals, per column;
    columns are measured as concurrent jobs.
    """
    def measure(table: str, df: DataFrame, column: str) -> tuple:
        x = F.col(column).cast("double")
        stats = df.agg(F.avg(x).alias("m"), F.stddev_samp(x).alias("s")).first()
        m, s = stats["m"], stats["s"]
        out = 0 if m is None or s is None else df.agg(count_if(F.abs(x - F.lit(m)) > F.lit(sigmas * s))).first()[0]
        return (table, column, m, s, out)

    return _rows(columns[0][1].sparkSession, _per_column(columns, measure),
                 "table_name string, column_name string, mean double, stddev double, outliers bigint")


def sigma_clipped_stats(columns: Sequence[tuple[str, DataFrame, str]], sigmas: float = Z_SIGMAS) -> DataFrame:
    """Robust mean and spread by repeated clipping, per column (concurrent jobs)."""
    def measure(table: str, df: DataFrame, column: str) -> tuple:
        rounds, kept, mean, sd = sigma_clip(value_counts(df, column), sigmas)
        return (table, column, rounds, kept, mean, sd)

    return _rows(columns[0][1].sparkSession, _per_column(columns, measure),
                 "table_name string, column_name string, rounds int, kept bigint, mean double, stddev double")


def declared_length_violations(src: Sources, lengths: Mapping[str, Mapping[str, int]] = DECLARED_LENGTHS) -> DataFrame:
    """Values longer (in characters) than their column's declared length; one scan per table."""
    tables = source_tables(src)
    frames = []
    for table, columns in lengths.items():
        df = tables[table]
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     F.length(F.col(c)).cast("int").alias("value_length"),
                                     F.lit(n).cast("int").alias("max_length"))
                            for c, n in columns.items()])
        exploded = df.select("id", F.inline(entries))
        frames.append(exploded.where(F.col("value_length") > F.col("max_length"))
                      .select(F.lit(table).alias("table_name"), "id", "column_name", "value_length", "max_length"))
    return union_all(frames)


def reconcile_source_star(src: Sources, star: Star) -> DataFrame:
    """Source against star row counts, and Unknown-key lines against their causes."""
    spark = src.orders.sparkSession
    orphans = retail_orphans(src).groupBy("column_name").agg(F.sum("lines").alias("lines"))
    orphan_counts = {r["column_name"]: r["lines"] for r in orphans.collect()}
    src_row = src.orders.agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(F.col("customer_id").isNull()).alias("null_customer"),
        count_if(F.col("product_id").isNull()).alias("null_product")).first()
    fact_row = star.fact_orders.agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(F.col("customer_sk") == UNKNOWN_KEY).alias("unknown_customer"),
        count_if(F.col("product_sk") == UNKNOWN_KEY).alias("unknown_product")).first()
    rows = [
        ("customers", src.customers.count(), star.dim_customer.count() - 1),
        ("products", src.products.count(), star.dim_product.count() - 1),
        ("order lines", src_row["lines"], fact_row["lines"]),
        ("unknown customer lines", src_row["null_customer"] + (orphan_counts.get("customer_id") or 0),
         fact_row["unknown_customer"]),
        ("unknown product lines", src_row["null_product"] + (orphan_counts.get("product_id") or 0),
         fact_row["unknown_product"]),
    ]
    df = spark.createDataFrame(rows, "check_name string, source_value bigint, star_value bigint")
    return df.withColumn("matches", F.col("source_value") == F.col("star_value"))


def audit_findings(src: Sources, as_of: dt.date, stored: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The seven-step audit of the source layer as graded findings.

    Steps: 1 inventory (INFO), 2 NULLs (WARNING), 3 repeated unique values (ERROR),
    4 impossible values (ERROR), 5 IQR outliers (INFO), 6 formats (ERROR) and phone
    digits (WARNING), 7 orphaned keys and price divergence (ERROR). Steps 1 and 2 look at
    the tables ``stored``, with whatever columns they have.
    """
    spark = src.orders.sparkSession
    tables = source_tables(src)
    stored = stored or tables
    cols = ["step", "table_name", "column_name", "check_name", "severity", "affected"]

    def shaped(df: DataFrame, step: int, table: Column, column: Column, check: Column,
               severity: str, affected: Column) -> DataFrame:
        return df.select(F.lit(step).cast("int").alias("step"), table.alias("table_name"),
                         column.cast("string").alias("column_name"), check.alias("check_name"),
                         F.lit(severity).alias("severity"), affected.cast("long").alias("affected"))

    inv = table_inventory(stored).select("table_name", "row_count").distinct()
    step1 = shaped(inv, 1, F.col("table_name"), F.lit(None), F.lit("rows"), "INFO", F.col("row_count"))
    nulls = null_profile(stored).where(F.col("null_count") > 0)
    step2 = shaped(nulls, 2, F.col("table_name"), F.col("column_name"), F.lit("nulls"), "WARNING", F.col("null_count"))
    dups = (duplicate_values(retail_unique_columns(src)).groupBy("table_name", "column_name")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0))
    step3 = shaped(dups, 3, F.col("table_name"), F.col("column_name"), F.lit("duplicates"), "ERROR", F.col("n"))
    ranges = range_violations(tables, range_rules(as_of)).where(F.col("violations") > 0)
    step4 = shaped(ranges, 4, F.col("table_name"), F.col("column_name"),
                   F.concat(F.lit("range:"), F.col("rule")), "ERROR", F.col("violations"))
    outliers = statistical_outliers(numeric_columns(src))
    step5 = shaped(outliers, 5, F.col("table_name"), F.col("column_name"), F.lit("outliers"), "INFO", F.col("outliers"))
    patterns = pattern_violations(retail_patterns(src)).where(F.col("violations") > 0)
    step6a = shaped(patterns, 6, F.col("table_name"), F.col("column_name"), F.lit("pattern"), "ERROR",
                    F.col("violations"))
    phones = phone_digit_violations(src.customers).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
    step6b = shaped(phones, 6, F.lit("src_customers"), F.lit("phone"), F.lit("phone digits"), "WARNING", F.col("n"))
    orphans = (retail_orphans(src).groupBy("column_name").agg(F.sum("lines").alias("n"))
               .where(F.col("n") > 0))
    step7a = shaped(orphans, 7, F.lit("src_orders"), F.col("column_name"), F.lit("orphans"), "ERROR", F.col("n"))
    divergence = value_divergence(src.orders, src.products).agg(F.count(F.lit(1)).alias("n"))
    step7b = shaped(divergence, 7, F.lit("src_orders"), F.lit("unit_price"), F.lit("price divergence"), "ERROR",
                    F.col("n"))
    out = union_all([step1, step2, step3, step4, step5, step6a, step6b, step7a, step7b])
    return out.select(*cols)


def duplicate_key_pairs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Composite key values (no NULL part) held by more than one row, with their count."""
    complete = df
    for k in keys:
        complete = complete.where(F.col(k).isNotNull())
    return (complete.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
            .where(F.col("occurrences") > 1))
