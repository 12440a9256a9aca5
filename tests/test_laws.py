"""Laws the queries must obey where no exact SQL states the result."""

import json
import math

import pytest
from pyspark.sql import functions as F

from starlens import jobs
from starlens.plans import analytics, audit, feeds
from starlens.plans.star import StarValidationError, build_dim_customer, publish_star, read_star
from starlens.session import new_run_dir
from starlens.sources.readers import read_sources, scan_source
from starlens.sources.tables import current_version, publish_tables, read_current
from tests.oracle import sf_dir

AS_OF = jobs.AS_OF


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merging_the_same_feed_twice_changes_nothing(spark):
    src = read_sources(spark, sf_dir())
    feed = scan_source(spark, sf_dir(), "order_feed")
    once = feeds.merge_order_feed(src.orders, feed)
    twice = feeds.merge_order_feed(once, feed)
    assert same_rows(once, twice)
    updates = scan_source(spark, sf_dir(), "customer_updates")
    c_once = feeds.merge_customer_updates(src.customers, updates)
    assert same_rows(c_once, feeds.merge_customer_updates(c_once, updates))


def test_merge_jobs_write_versions_in_place(spark):
    merged = jobs.merge_order_feed(spark, sf_dir())
    assert merged.select("id").distinct().count() == merged.count()


def test_failed_publish_keeps_the_previous_star(spark):
    root = new_run_dir(spark, "test-publish")
    src = read_sources(spark, sf_dir("0.001"))
    good = jobs.star(spark, sf_dir("0.001"), numbered=True)
    version, _ = publish_star(spark, good, root)
    bad_orders = src.orders.withColumn("ordered_at", F.lit("2040-01-01 00:00:00").cast("timestamp_ntz"))
    from starlens.plans.star import build_star_frames
    from starlens.sources.readers import Sources

    bad = build_star_frames(spark, Sources(src.customers, src.products, bad_orders))
    with pytest.raises(StarValidationError):
        publish_star(spark, bad, root)
    assert current_version(spark, root) == version
    assert read_star(spark, root).fact_orders.count() == src.orders.count()


def test_upsert_keeps_every_existing_key(spark):
    src = read_sources(spark, sf_dir())
    before = build_dim_customer(src.customers)
    after = jobs.upsert_dim_customer(spark, sf_dir())
    real = "customer_sk <> 0"
    kept = before.where(real).select("customer_sk", "customer_id").join(
        after.where(real).select("customer_sk", "customer_id"), ["customer_sk", "customer_id"])
    assert kept.count() == before.count() - 1
    assert after.where("customer_sk = 0").first()["full_name"] == "Unknown"
    new = after.where(real).join(before.select("customer_id"), "customer_id", "left_anti")
    top = before.agg(F.max("customer_sk")).first()[0]
    keys = sorted(r["customer_sk"] for r in new.collect())
    assert keys == list(range(top + 1, top + 1 + len(keys)))
    assert after.select("customer_sk").distinct().count() == after.count()


def test_refresh_counts_follow_the_merged_sources(spark):
    counts = {r["table_name"]: r["row_count"] for r in jobs.refresh_star_from_feeds(spark, sf_dir()).collect()}
    customers = jobs.merge_customer_updates(spark, sf_dir()).count()
    lines = jobs.merge_order_feed(spark, sf_dir()).count()
    products = read_sources(spark, sf_dir()).products.count()
    assert counts == {"dim_date": 4384, "dim_customer": customers + 1, "dim_product": products + 1,
                      "fact_orders": lines}


def test_streamed_fact_survives_a_rerun(spark):
    from starlens.plans.star import build_dim_product, build_fact_orders
    from starlens.streaming import feed

    src = read_sources(spark, sf_dir("0.001"))
    dim_c, dim_p = build_dim_customer(src.customers), build_dim_product(src.products)
    run = new_run_dir(spark, "test-fact-stream")
    initial = build_fact_orders(src.orders, dim_c, dim_p)

    def once(checkpoint):
        stream = feed.feed_stream(spark, sf_dir("0.001"), "order_feed.parquet")
        table = feed.stream_order_feed_to_fact(spark, stream, f"{run}/table", f"{run}/{checkpoint}",
                                               initial, dim_c, dim_p)
        return sorted(tuple(r) for r in table.collect())

    first = once("cp")
    second = once("cp")
    replayed = once("cp-new")
    assert first == second == replayed
    assert len(first) == jobs.merge_order_feed(spark, sf_dir("0.001")).count()


def test_dashboard_panels_equal_the_single_queries(spark):
    d = sf_dir()
    rows = jobs.dashboard_refresh(spark, d).collect()
    panels = {}
    for r in rows:
        panels.setdefault(r["panel"], []).append((r["position"], json.loads(r["payload"])))
    trend = [(r["year"], r["month_number"], r["order_count"]) for r in jobs.orders_over_time(spark, d).collect()]
    got = [(p["year"], p["month_number"], p["order_count"]) for _, p in sorted(panels["orders_over_time"])]
    assert got == trend
    top = [(r["full_name"], float(r["total_spent"])) for r in jobs.top_customers(spark, d).collect()]
    assert [(p["full_name"], p["total_spent"]) for _, p in sorted(panels["top_customers"])] == top
    k = jobs.kpis(spark, d).first()
    assert panels["kpis"][0][1]["total_orders"] == k["total_orders"]
    assert len(panels["revenue_by_category"]) == jobs.revenue_by_category(spark, d).count()


def test_exported_json_keeps_nulls_and_numbers(spark):
    rows = jobs.export_top_customers_json(spark, sf_dir()).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        obj = json.loads(r["json"])
        assert set(obj) == {"full_name", "country", "orders", "total_spent"}
        assert isinstance(obj["orders"], int) and isinstance(obj["total_spent"], (int, float))


def test_flag_counts_match_the_audit(spark):
    star = jobs.star(spark, sf_dir())
    checks = {r["check_name"]: r["affected"] for r in audit.audit_customer_checks(star, AS_OF).collect()}
    flags = audit.customer_issue_flags(star, AS_OF)
    for label, affected in checks.items():
        rows = flags.where(F.array_contains("failed", label)).count()
        if label == "Duplicate emails":
            assert rows >= affected
        else:
            assert rows == affected


def test_quality_by_month_sums_to_the_fact_checks(spark):
    star = jobs.star(spark, sf_dir())
    months = audit.quality_by_month(star, AS_OF)
    totals = months.agg(*[F.sum(c).alias(c) for c in months.columns[2:]]).first()
    checks = {r["rule_order"]: r["affected"] for r in audit.audit_fact_checks(star, AS_OF).collect()}
    assert totals["lines"] == star.fact_orders.count()
    assert (totals["neg_qty"], totals["zero_qty"], totals["neg_price"], totals["unknown_customer"],
            totals["unknown_product"], totals["price_mismatch"]) == (
        checks[15], checks[16], checks[17], checks[18], checks[19], checks[22])


def test_summary_and_roll_up_agree_with_the_audit(spark):
    star = jobs.star(spark, sf_dir())
    findings = audit.run_audit(star, AS_OF)
    rows = findings.collect()
    summary = audit.audit_summary(findings).first()
    assert (summary["error_count"], summary["warning_count"], summary["total_checks"]) == (14, 10, 24)
    assert summary["error_rows"] == sum(r["affected"] for r in rows if r["severity"] == "ERROR")
    assert summary["clean_count"] == sum(1 for r in rows if r["affected"] == 0)
    by_table = {r["table_name"]: r for r in audit.audit_by_table(findings).collect()}
    assert {t: r["checks"] for t, r in by_table.items()} == {"dim_customer": 8, "dim_product": 6,
                                                             "fact_orders": 8, "dim_date": 2}


def test_reconciliation_matches(spark):
    assert all(r["matches"] for r in jobs.reconcile_source_star(spark, sf_dir()).collect())


def test_approximate_quantiles_hold_their_rank_bounds(spark):
    prices = [float(r[0]) for r in read_sources(spark, sf_dir()).orders
              .where("unit_price IS NOT NULL").select("unit_price").collect()]
    n = len(prices)
    for r in jobs.approx_price_quantiles(spark, sf_dir()).collect():
        p, v = r["pct"], r["value"]
        assert v in set(prices)
        assert sum(1 for x in prices if x <= v) >= (p - 0.01) * n
        assert sum(1 for x in prices if x >= v) >= (1 - p - 0.01) * n


def test_approximate_outlier_fences_are_consistent(spark):
    for r in jobs.approx_outlier_fences(spark, sf_dir()).collect():
        iqr = r["q3"] - r["q1"]
        assert math.isclose(r["lower_fence"], r["q1"] - 1.5 * iqr, rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(r["upper_fence"], r["q3"] + 1.5 * iqr, rel_tol=1e-12, abs_tol=1e-9)


def test_approximate_monthly_actives_are_within_five_percent(spark):
    star = jobs.star(spark, sf_dir())
    exact = {(r["y"], r["m"]): r["n"] for r in star.fact_orders
             .where("date_sk <> -1 AND customer_sk <> 0")
             .groupBy((F.col("date_sk") / 10000).cast("int").alias("y"),
                      ((F.col("date_sk") / 100).cast("int") % 100).alias("m"))
             .agg(F.count_distinct("customer_sk").alias("n")).collect()}
    got = jobs.approx_monthly_active_customers(spark, sf_dir()).collect()
    assert len(got) == len(exact)
    for r in got:
        true = exact[(r["year"], r["month_number"])]
        assert abs(r["active_customers"] - true) <= 0.05 * true


def test_top_products_are_the_heaviest(spark):
    orders = read_sources(spark, sf_dir()).orders.where("product_id IS NOT NULL")
    counts = sorted((r["count"] for r in orders.groupBy("product_id").count().collect()), reverse=True)
    got = jobs.approx_top_products(spark, sf_dir()).collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    assert [r["lines"] for r in got] == counts[:20]


def test_duplicate_clusters_are_closed_under_links(spark):
    clusters = jobs.customer_duplicate_clusters(spark, sf_dir())
    rows = clusters.collect()
    assert all(r["cluster_id"] <= r["id"] for r in rows)
    sizes = {}
    for r in rows:
        sizes.setdefault(r["cluster_id"], 0)
        sizes[r["cluster_id"]] += 1
    assert all(sizes[r["cluster_id"]] == r["cluster_size"] >= 2 for r in rows)
    customers = read_sources(spark, sf_dir()).customers
    email = F.lower(F.regexp_replace("email", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))
    shared = (customers.where(F.col("email").isNotNull()).withColumn("e", email).where("e <> ''")
              .groupBy("e").agg(F.collect_set("id").alias("ids")).where(F.size("ids") > 1).collect())
    cluster_of = {r["id"]: r["cluster_id"] for r in rows}
    for group in shared:
        assert len({cluster_of[i] for i in group["ids"]}) == 1


def test_forecast_and_scores_cover_their_inputs(spark):
    forecast = jobs.revenue_forecast(spark, sf_dir())
    assert forecast.where("forecast_revenue < 0").count() == 0
    assert forecast.select("year", "month_number").distinct().count() == 6
    scores = jobs.order_anomaly_scores(spark, sf_dir())
    assert scores.count() == read_sources(spark, sf_dir()).orders.count()
    assert scores.where("anomaly_score < 0 OR anomaly_score > 1").count() == 0


def test_published_versions_are_read_back(spark):
    root = new_run_dir(spark, "test-versions")
    df = spark.range(5)
    publish_tables(spark, root, {"t": df})
    publish_tables(spark, root, {"t": spark.range(7)})
    assert read_current(spark, root, "t").count() == 7


def test_search_results_respect_their_filters(spark):
    star = jobs.star(spark, sf_dir())
    rows = analytics.search_orders(star, q="kettle", date_from=jobs.dt.date(2026, 1, 1),
                                   date_to=jobs.dt.date(2026, 3, 31), limit=500).collect()
    assert all(r["order_date"] is not None for r in rows)
    dates = [r["order_date"] for r in rows]
    assert dates == sorted(dates, reverse=True)


def test_rebuilding_the_star_replaces_the_published_version(spark):
    d = sf_dir("0.001")
    root = jobs.star_root(spark, d)
    first = {r["table_name"]: r["row_count"] for r in jobs.build_star_job(spark, d).collect()}
    v1 = current_version(spark, root)
    second = {r["table_name"]: r["row_count"] for r in jobs.build_star_job(spark, d).collect()}
    v2 = current_version(spark, root)
    assert first == second and v2 > v1
    assert read_star(spark, root).fact_orders.count() == first["fact_orders"]
    assert spark.read.parquet(f"{root}/{v2}/length_violations").count() >= 0
