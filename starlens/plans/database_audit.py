"""Seven-step audit of any set of tables, steered by settings instead of table-specific code.

Tables and columns come from the stored schemas. NaN counts as NULL. The steps are rows
per table, NULLs, repeated keys, impossible and outlying amounts, formats, orphaned
references and dates in the wrong order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import count_if
from starlens.operators.frames import table_row_counts, union_all
from starlens.plans.profiling import duplicate_key_pairs, null_profile, orphan_keys, pattern_violations, statistical_outliers


@dataclass(frozen=True)
class AuditRules:
    """What is known about the tables.

    ``keys`` names the columns that identify a row where that is not the first column
    alone; ``references`` are (table, column, parent table), to the parent's first column;
    ``in_order`` are (check, table, column, reference, parent table, parent column), where
    the column must not lie before the parent's.
    """

    keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    amounts: Sequence[tuple[str, str]] = ()
    patterns: Sequence[tuple[str, str, str]] = ()
    references: Sequence[tuple[str, str, str]] = ()
    in_order: Sequence[tuple[str, str, str, str, str, str]] = ()


# The order database: regions, nations, customers, suppliers, parts, orders and their lines.
ORDER_RULES = AuditRules(
    keys={"lineitem": ("l_orderkey", "l_linenumber")},
    amounts=(("lineitem", "l_quantity"), ("lineitem", "l_extendedprice"), ("orders", "o_totalprice"),
             ("part", "p_retailprice")),
    patterns=(("customer", "c_name", r"^Customer#[0-9]{9}\z"), ("supplier", "s_name", r"^Supplier#[0-9]{9}\z")),
    references=(("nation", "n_regionkey", "region"), ("customer", "c_nationkey", "nation"),
                ("supplier", "s_nationkey", "nation"), ("orders", "o_custkey", "customer"),
                ("lineitem", "l_orderkey", "orders"), ("lineitem", "l_partkey", "part"),
                ("lineitem", "l_suppkey", "supplier")),
    in_order=(("shipped before ordered", "lineitem", "l_shipdate", "l_orderkey", "orders", "o_orderdate"),),
)


def without_nan(df: DataFrame) -> DataFrame:
    """``df`` with NULL for NaN."""
    return df.select(*[F.nanvl(f.name, F.lit(None).cast(f.dataType)).alias(f.name)
                       if f.dataType.typeName() in ("double", "float") else F.col(f.name) for f in df.schema])


def _finding(rows: DataFrame, step: int, table, column, check, severity: str, affected: str) -> DataFrame:
    return rows.select(F.lit(step).alias("step"), table.alias("table_name"), column.cast("string").alias("column_name"),
                       check.alias("check_name"), F.lit(severity).alias("severity"),
                       F.col(affected).cast("long").alias("affected"))


def audit_database(tables: Mapping[str, DataFrame], rules: AuditRules) -> DataFrame:
    """One row per finding; those that affect nothing are left out, except the row counts."""
    tables = {name: without_nan(df) for name, df in tables.items()}
    first = {name: df.columns[0] for name, df in tables.items()}
    table, column = F.col("table_name"), F.col("column_name")
    found = [_finding(null_profile(tables), 2, table, column, F.lit("nulls"), "WARNING", "null_count")]
    for name, df in tables.items():
        key = rules.keys.get(name, (first[name],))
        repeated = duplicate_key_pairs(df, key).agg(F.count(F.lit(1)).alias("n"))
        found.append(_finding(repeated, 3, F.lit(name), F.lit(",".join(key)), F.lit("duplicates"), "ERROR", "n"))
    for name, amount in rules.amounts:
        negative = tables[name].agg(count_if(F.col(amount) < 0).alias("n"))
        found.append(_finding(negative, 4, F.lit(name), F.lit(amount), F.lit("negative"), "ERROR", "n"))
    if rules.amounts:
        outliers = statistical_outliers([(name, tables[name], amount) for name, amount in rules.amounts])
        found.append(_finding(outliers, 4, table, column, F.lit("outliers"), "INFO", "outliers"))
    if rules.patterns:
        broken = pattern_violations([(name, tables[name], own, pattern) for name, own, pattern in rules.patterns])
        found.append(_finding(broken, 5, table, column, F.lit("pattern"), "ERROR", "violations"))
    for name, own, parent in rules.references:
        orphans = orphan_keys(tables[name], [(own, tables[parent], first[parent])]).agg(F.sum("lines").alias("n"))
        found.append(_finding(orphans, 6, F.lit(name), F.lit(own), F.lit("orphans"), "ERROR", "n"))
    for check, name, own, reference, parent, other in rules.in_order:
        parents = tables[parent].select(F.col(first[parent]).alias("parent_key"), F.col(other).alias("earliest"))
        early = (tables[name].join(parents, F.col(reference) == F.col("parent_key"))
                 .agg(count_if(F.col(own) < F.col("earliest")).alias("n")))
        found.append(_finding(early, 7, F.lit(name), F.lit(own), F.lit(check), "ERROR", "n"))
    rows = _finding(table_row_counts(tables), 1, table, F.lit(None), F.lit("rows"), "INFO", "row_count")
    return rows.unionByName(union_all(found).where("affected > 0"))
