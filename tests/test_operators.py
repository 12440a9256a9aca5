"""Custom operators against brute-force versions on small tables built here."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from starlens.operators.clusters import connected_components
from starlens.operators.keys import global_row_number, global_running_sum, join_dimension
from starlens.operators.stats import exact_quantiles, sigma_clip, value_counts


def test_global_row_number_is_gap_free_rank_whatever_the_layout(spark):
    rng = random.Random(7)
    ids = rng.sample(range(-10_000, 1_000_000), 3000)
    df = spark.createDataFrame([(i, str(i)) for i in ids], "id long, v string").repartition(13)
    expected = {v: r + 1 for r, v in enumerate(sorted(ids))}
    for buckets in (1, 4, 37):
        got = {r["id"]: r["n"] for r in global_row_number(df, ["id"], "n", buckets=buckets).collect()}
        assert got == expected


def test_global_row_number_handles_ties_and_empty_input(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (2,), (2,), (5,)], "k long")
    nums = sorted(r["n"] for r in global_row_number(df, ["k"], "n", start=10).collect())
    assert nums == list(range(10, 16))
    empty = spark.createDataFrame([], "k long")
    assert global_row_number(empty, ["k"], "n").count() == 0


def test_global_running_sum(spark):
    rows = [(i, i % 3) for i in range(1, 500)]
    df = spark.createDataFrame(rows, "k long, w long").repartition(5)
    got = {r["k"]: r["s"] for r in global_running_sum(df, "k", "w", "s", buckets=6).collect()}
    running, expected = 0, {}
    for k, w in rows:
        running += w
        expected[k] = running
    assert got == expected


def test_dimension_join_shuffle_path_with_hot_and_null_keys_matches_broadcast(spark):
    rng = random.Random(3)
    fact_rows = []
    for i in range(4000):
        r = rng.random()
        key = 1 if r < 0.4 else (None if r < 0.5 else (999 if r < 0.55 else rng.randint(2, 60)))
        fact_rows.append((i, key))
    fact = spark.createDataFrame(fact_rows, "id long, fk long")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(1, 61)], "nk long, name string")
    small = {r["id"]: r["name"] for r in join_dimension(fact, dim, "fk", "nk", ["name"]).collect()}
    spread = join_dimension(fact, dim, "fk", "nk", ["name"], broadcast_rows=0, hot_share=0.05,
                            salt_buckets=7, salt_by=["id"])
    big = {r["id"]: r["name"] for r in spread.collect()}
    assert spread.count() == 4000
    assert small == big
    expected = {i: (f"name{k}" if k is not None and k <= 60 else None) for i, k in fact_rows}
    assert big == expected


def test_large_dimension_is_not_broadcast_for_compressing_well(spark):
    fact = spark.createDataFrame([(i, i % 50) for i in range(1000)], "id long, fk long")
    dim = spark.createDataFrame([(k, 7 * k) for k in range(40)], "nk long, value long")
    joined = join_dimension(fact, dim, "fk", "nk", ["value"], broadcast_rows=0, salt_by=["id"])
    assert {r["id"]: r["value"] for r in joined.collect()} == {i: 7 * (i % 50) if i % 50 < 40 else None for i in range(1000)}
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()


def test_null_keys_of_a_shuffled_join_are_spread(spark):
    thresholds = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name, None) for name in thresholds}
    fact = spark.createDataFrame([(i, None if i % 2 else i) for i in range(1000)], "id long, fk long")
    dim = spark.createDataFrame([(i, i) for i in range(1000)], "nk long, value long")
    try:
        for name in thresholds:
            spark.conf.set(name, "-1")
        joined = join_dimension(fact, dim, "fk", "nk", ["value"], broadcast_rows=0, hot_share=0.9, salt_by=["id"])
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert {(r.id, r.value) for r in rows} == {(i, None if i % 2 else i) for i in range(1000)}
    assert len({r.task for r in rows if r.fk is None}) > 4


def test_hot_keys_are_sought_in_the_lines_as_stored(spark, monkeypatch):
    from starlens.operators import keys
    from starlens.plans.star import build_fact_orders

    orders = spark.createDataFrame([(1, 5, 6, 2, None)], "id long, customer_id long, product_id long, quantity int, ordered_at timestamp_ntz")
    orders = orders.withColumn("unit_price", F.lit("1.50").cast("decimal(10,2)"))
    customers = spark.createDataFrame([(5, 1)], "customer_id long, customer_sk long")
    products = spark.createDataFrame([(6, 3)], "product_id long, product_sk long")
    seen = []
    monkeypatch.setattr(keys, "hot_keys", lambda df, key, share: seen.append(df._jdf.queryExecution().analyzed().toString()) or [])
    fact = build_fact_orders(orders, customers, products, customer_rows=10**9, product_rows=10**9)
    assert len(seen) == 2 and not any("Join" in plan for plan in seen)
    assert [(r.customer_sk, r.product_sk, r.date_sk) for r in fact.collect()] == [(1, 3, -1)]


def _union_find(edges, vertices):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: min(u for u in vertices if find(u) == find(v)) for v in vertices}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randint(1, 300), rng.randint(1, 300)) for _ in range(250)]
    edges += [(i, i + 1) for i in range(400, 460)]  # a long chain
    edges += [(1000, j) for j in range(1001, 1100)]  # a hub
    edges = [(a, b) for a, b in edges if a != b]
    vertices = {v for e in edges for v in e}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    assert got == _union_find(edges, vertices)


def test_exact_quantiles_match_numpy_linear(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(100, 15, 1500).round(2), [1e6, -1e5], np.repeat(7.0, 200)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    n, qs = exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.75, 1.0])
    assert n == len(values)
    assert np.allclose(qs, np.percentile(values, [0, 25, 50, 75, 100]))


def test_sigma_clip_matches_a_plain_loop(spark):
    rng = np.random.default_rng(9)
    values = np.concatenate([rng.normal(50, 5, 2000), [500, 900, -400, 1e4]])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    rounds, kept, mean, sd = sigma_clip(value_counts(df, "x"))
    keep, expected_rounds = values.copy(), 0
    while True:
        m, s = keep.mean(), keep.std(ddof=1)
        nxt = keep[np.abs(keep - m) <= 3 * s]
        if len(nxt) == len(keep):
            break
        keep, expected_rounds = nxt, expected_rounds + 1
    assert (rounds, kept) == (expected_rounds, len(keep))
    assert math.isclose(mean, keep.mean(), rel_tol=1e-9) and math.isclose(sd, keep.std(ddof=1), rel_tol=1e-9)


def test_value_counts_skip_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (3,)], "x int")
    got = {r["value"]: r["n"] for r in value_counts(df, "x").collect()}
    assert got == {1.0: 2, 3.0: 1}


def test_no_python_functions_in_plans(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(100)], "id long, k long")
    plan = global_row_number(df, ["id"], "n")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    joined = join_dimension(df, spark.createDataFrame([(1, "a")], "nk long, v string"), "k", "nk", ["v"],
                            broadcast_rows=0, salt_by=["id"])
    assert "Python" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.where(F.col("v").isNotNull()).count() == 20


def test_large_table_paths_give_the_same_star(spark):
    from starlens.plans.star import build_dim_customer, build_dim_product, build_fact_orders
    from starlens.sources.readers import read_sources
    from tests.oracle import sf_dir

    src = read_sources(spark, sf_dir())
    dim_c, dim_p = build_dim_customer(src.customers), build_dim_product(src.products)
    small = build_fact_orders(src.orders, dim_c, dim_p)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        # Row counts above every bound force salted shuffle joins.
        big = build_fact_orders(src.orders, dim_c, dim_p, customer_rows=10**12, product_rows=10**12)
        assert small.exceptAll(big).count() == 0 and big.exceptAll(small).count() == 0
        plan = big._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_keyed_sequence_splits_hot_keys_and_matches_a_plain_window(spark):
    from pyspark.sql import Window

    from starlens.operators.sequence import keyed_sequence

    rng = random.Random(5)
    rows = []
    for seq in range(3000):
        key = 7 if rng.random() < 0.6 else rng.randint(1, 40)
        rows.append((key, seq if rng.random() > 0.01 else None, rng.randint(0, 3)))
    df = spark.createDataFrame(rows, "k long, s long, v int")
    # Rows whose order value is NULL tie; keep one per key so the order is total.
    unique = df.where(F.col("s").isNotNull()).unionByName(df.where("s IS NULL").dropDuplicates(["k"]))
    w2 = Window.partitionBy("k").orderBy(F.col("s").asc_nulls_first())
    expected = unique.select("k", "s", "v", F.row_number().over(w2).alias("pos"),
                             F.lag("v").over(w2).alias("prev"), F.lead("v").over(w2).alias("next"),
                             F.lead(F.lit(1)).over(w2).isNotNull().alias("has_next"))
    got = keyed_sequence(unique, "k", "s", ["v"], hot_share=0.2, pieces=9).select(
        "k", "s", "v", F.col("__pos").alias("pos"), F.col("__prev_v").alias("prev"),
        F.col("__next_v").alias("next"), F.col("__has_next").alias("has_next"))
    assert expected.exceptAll(got).count() == 0 and got.exceptAll(expected).count() == 0


def test_customer_history_with_a_hot_customer_matches_the_plain_path(spark):
    from starlens.plans.feeds import customer_history
    from starlens.sources.readers import read_sources, scan_source
    from tests.oracle import sf_dir

    customers = read_sources(spark, sf_dir()).customers
    updates = scan_source(spark, sf_dir(), "customer_updates")
    # Re-point half of the changes at one customer so it holds a large share of them.
    hot = updates.withColumn("id", F.when(F.col("change_seq") % 2 == 0, F.lit(3)).otherwise(F.col("id")))
    plain = customer_history(customers, hot, hot_share=0.99)
    split = customer_history(customers, hot, hot_share=0.1, pieces=5)
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
    assert split.where("customer_id = 3").count() > 100


def test_table_row_counts_and_bands(spark):
    from starlens.functions.columns import band
    from starlens.operators.frames import table_row_counts

    counts = table_row_counts({"a": spark.range(3), "b": spark.range(0), "c": spark.range(7)}).collect()
    assert [(r["table_name"], r["row_count"]) for r in counts] == [("a", 3), ("b", 0), ("c", 7)]
    df = spark.createDataFrame([(-5,), (0,), (20,), (None,)], "x int")
    x = F.col("x")
    got = [r["b"] for r in df.select(band([("neg", x < 0), ("big", x > 10)], "other").alias("b")).collect()]
    assert got == ["neg", "other", "big", "other"]


def test_large_tables_are_numbered_in_more_tasks(spark, monkeypatch):
    from starlens import session

    monkeypatch.setattr(session, "TASK_ROWS", 50)
    df = spark.range(1000).withColumn("id", F.col("id") * 7 % 1000)
    rows = global_row_number(df, ["id"], "n", rows=1000).selectExpr("id", "n", "spark_partition_id() AS task").collect()
    assert all(r.n == r.id + 1 for r in rows) and len(rows) == 1000
    assert len({r.task for r in rows}) == 20
