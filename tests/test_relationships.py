"""Implied foreign keys against a comparison of every pair of columns in DuckDB."""

import itertools

import duckdb
import pytest

from starlens import jobs
from starlens.plans.relationships import discover_relationships
from tests.oracle import assert_same_rows, data_folder


def compared_pairwise(folder, names):
    con = duckdb.connect()
    kinds = {"TINYINT": "number", "SMALLINT": "number", "INTEGER": "number", "BIGINT": "number", "VARCHAR": "word"}
    columns, keys = [], {}
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        for column, kind, *_ in con.execute(f"DESCRIBE {name}").fetchall():
            if kind not in kinds:
                continue
            rows, filled, distinct = con.execute(f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {name}").fetchone()
            if filled:
                columns.append((name, column, kinds[kind], filled))
            if rows and rows == distinct:
                keys[name, column] = (kinds[kind], distinct)
    found = {}
    for (table, column, kind, filled), ((parent, key), (key_kind, size)) in itertools.product(columns, keys.items()):
        if table != parent and kind == key_kind:
            covered, shared = con.execute(f"SELECT count(*), count(DISTINCT {column}) FROM {table} WHERE {column} IN "
                                          f"(SELECT {key} FROM {parent})").fetchone()
            if covered / filled >= 0.9 and shared / size > 0.5:
                found.setdefault((table, column), []).append((parent, key, covered / filled, shared / size, filled - covered))
    return [(*child, *fit) for child, fits in found.items() for fit in fits if fit[3] == max(f[3] for f in fits)]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_relationships_equal_a_pairwise_comparison(spark, folder_name):
    folder = data_folder(folder_name)
    expected = compared_pairwise(folder, jobs.SOURCE_TABLES) + compared_pairwise(folder, jobs.ORDER_TABLES)
    assert expected
    assert_same_rows([tuple(r) for r in jobs.discover_relationships(spark, folder).collect()], expected)


def test_ties_empty_tables_and_types(spark):
    tables = {
        "a": spark.createDataFrame([(1, "1"), (2, "2")], "id int, code string"),
        "b": spark.createDataFrame([(1, 1.0), (2, 2.0)], "id long, amount double"),
        "c": spark.createDataFrame([(1, "2"), (1, None), (2, "x"), (None, "2")], "ref smallint, code string"),
        "empty": spark.createDataFrame([], "id int, code string")}
    found = {tuple(r)[:4]: tuple(r)[4:] for r in discover_relationships(tables).collect()}
    assert found == {("c", "ref", "a", "id"): (1.0, 1.0, 0), ("c", "ref", "b", "id"): (1.0, 1.0, 0),
                     ("a", "id", "b", "id"): (1.0, 1.0, 0), ("b", "id", "a", "id"): (1.0, 1.0, 0)}
