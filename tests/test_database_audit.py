"""The audit of the order database against counts taken table by table in DuckDB."""

import duckdb
import pytest

from starlens import jobs
from starlens.plans.database_audit import ORDER_RULES
from tests.oracle import assert_same_rows, data_folder


def expected_findings(folder):
    con = duckdb.connect()

    def count(sql):
        return con.execute(f"SELECT count(*) FROM {sql}").fetchone()[0]

    rows, found, first = [], [], {}
    for name in jobs.ORDER_TABLES:
        stored = f"read_parquet('{folder}/{name}.parquet')"
        columns = con.execute(f"DESCRIBE SELECT * FROM {stored}").fetchall()
        shown = [f"CASE WHEN isnan({c[0]}) THEN NULL ELSE {c[0]} END AS {c[0]}" if c[1] in ("DOUBLE", "FLOAT") else c[0]
                 for c in columns]
        con.execute(f"CREATE VIEW {name} AS SELECT {', '.join(shown)} FROM {stored}")
        first[name] = columns[0][0]
        rows.append((1, name, None, "rows", "INFO", count(name)))
        found += [(2, name, c[0], "nulls", "WARNING", count(f"{name} WHERE {c[0]} IS NULL")) for c in columns]
        key = ORDER_RULES.keys.get(name, (first[name],))
        complete = " AND ".join(f"{c} IS NOT NULL" for c in key)
        found.append((3, name, ",".join(key), "duplicates", "ERROR", count(
            f"(SELECT 1 FROM {name} WHERE {complete} GROUP BY {', '.join(key)} HAVING count(*) > 1)")))
    for name, column in ORDER_RULES.amounts:
        found.append((4, name, column, "negative", "ERROR", count(f"{name} WHERE {column} < 0")))
        low, high = con.execute(f"SELECT quantile_cont({column}::DOUBLE, [0.25, 0.75]) FROM {name}").fetchone()[0]
        edge = 1.5 * (high - low)
        found.append((4, name, column, "outliers", "INFO", count(
            f"{name} WHERE {column}::DOUBLE < {low - edge!r} OR {column}::DOUBLE > {high + edge!r}")))
    for name, column, kind in (("customer", "c_name", "Customer"), ("supplier", "s_name", "Supplier")):
        found.append((5, name, column, "pattern", "ERROR", count(
            f"{name} WHERE NOT regexp_full_match({column}, '{kind}#[0-9]{{9}}')")))
    for name, column, parent in ORDER_RULES.references:
        found.append((6, name, column, "orphans", "ERROR", count(
            f"{name} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {first[parent]} FROM {parent} "
            f"WHERE {first[parent]} IS NOT NULL)")))
    found.append((7, "lineitem", "l_shipdate", "shipped before ordered", "ERROR", count(
        "lineitem JOIN orders ON l_orderkey = o_orderkey WHERE l_shipdate < o_orderdate")))
    return rows + [row for row in found if row[-1]]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_order_database_audit(spark, folder_name):
    folder = data_folder(folder_name)
    assert_same_rows([tuple(r) for r in jobs.audit_order_database(spark, folder).collect()], expected_findings(folder))
