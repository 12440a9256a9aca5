"""Edge cases of the star build, the dashboard queries and the audit, on small tables
built here. The names, emails and amounts are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from starlens.plans import analytics, audit
from starlens.plans.star import (
    StarValidationError,
    build_dim_customer,
    build_dim_date,
    build_star_frames,
    publish_star,
    validate_star,
)
from starlens.session import new_run_dir
from starlens.sources.readers import Sources
from starlens.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS

AS_OF = dt.date(2026, 4, 30)
TS = dt.datetime(2025, 3, 1, 10, 0)


def customer(i, first="Ann", last="Lee", email=None, country="AU", birth=dt.date(1980, 1, 1),
             signup=dt.date(2021, 1, 1), phone="0400 000 000"):
    return (i, first, last, email if email is not None else f"c{i}@example.com", phone, birth, signup, country)


def product(i, sku=None, name="Steel kettle", category="Kitchen", price="10.00", stock=5):
    code = sku if sku is not None else f"SKU-{i:04d}"
    return (i, code, name, category, Decimal(price) if price is not None else None, stock, TS)


def order(i, cust, prod, qty=1, price="10.00", when=TS):
    return (i, cust, prod, qty, Decimal(price) if price is not None else None, when)


def make_sources(spark, customers, products, orders):
    return Sources(spark.createDataFrame(customers, CUSTOMERS),
                   spark.createDataFrame(products, PRODUCTS),
                   spark.createDataFrame(orders, ORDERS))


def star_of(spark, customers, products, orders, profile="clean"):
    return build_star_frames(spark, make_sources(spark, customers, products, orders), profile)


def findings(spark, star):
    return {r["rule_order"]: r["affected"] for r in audit.run_audit(star, AS_OF).collect()}


def test_keys_follow_natural_key_order_and_facts_follow_them(spark):
    star = star_of(spark, [customer(10), customer(30), customer(20)], [product(1)],
                   [order(1, 30, 1), order(2, 10, 1)])
    keys = {r["customer_id"]: r["customer_sk"] for r in star.dim_customer.collect()}
    assert keys == {None: 0, 10: 1, 20: 2, 30: 3}
    facts = {r["order_id"]: r["customer_sk"] for r in star.fact_orders.collect()}
    assert facts == {1: 3, 2: 1}


def test_null_and_orphan_customers_route_to_unknown(spark):
    star = star_of(spark, [customer(1)], [product(1)], [order(1, None, 1), order(2, 999, 1), order(3, 1, 1)])
    facts = {r["order_id"]: r["customer_sk"] for r in star.fact_orders.collect()}
    assert facts == {1: 0, 2: 0, 3: 1}
    assert findings(spark, star)[18] == 2


def test_full_name_rules_of_both_profiles(spark):
    rows = [customer(1, first=None, last=None), customer(2, first=" Ana ", last="Ro"),
            customer(3, first="\tBo\n", last=" Li")]
    src = spark.createDataFrame(rows, CUSTOMERS)
    clean = {r["customer_id"]: r["full_name"] for r in build_dim_customer(src, "clean").collect()}
    padded = {r["customer_id"]: r["full_name"] for r in build_dim_customer(src, "padded").collect()}
    assert clean == {None: "Unknown", 1: None, 2: "Ana Ro", 3: "Bo Li"}
    assert padded == {None: "Unknown", 1: "", 2: "Ana  Ro", 3: "\tBo\n  Li"}
    sentinel = build_dim_customer(src, "padded").where("customer_sk = 0").first()
    assert (sentinel["first_name"], sentinel["last_name"]) == ("Unknown", "Unknown")


def test_negative_times_negative_is_revenue_and_null_quantity_adds_nothing(spark):
    star = star_of(spark, [customer(1)], [product(1, price="5.00")],
                   [order(1, 1, 1, qty=-2, price="-5.00"), order(2, 1, 1, qty=None)])
    k = analytics.kpis(star).first()
    assert k["total_orders"] == 2
    assert k["total_revenue"] == Decimal("10.00")
    f = findings(spark, star)
    assert f[15] == 1 and f[17] == 1 and f[16] == 0


def test_line_total_overflow_fails_the_build(spark):
    star = star_of(spark, [customer(1)], [product(1)], [order(1, 1, 1, qty=2_000_000_000, price="99999999.99")])
    with pytest.raises(Exception):
        star.fact_orders.collect()


def test_order_outside_calendar_violates_date_key_and_is_not_published(spark):
    star = star_of(spark, [customer(1)], [product(1)], [order(1, 1, 1, when=dt.datetime(2032, 1, 1))])
    checks = {r["constraint_name"]: r["violations"] for r in validate_star(star).collect()}
    assert checks["fk_date"] == 1 and sum(checks.values()) == 1
    with pytest.raises(StarValidationError):
        publish_star(spark, star, new_run_dir(spark, "test-star"))


def test_late_on_as_of_day_counts_in_trend_and_is_not_future(spark):
    late = dt.datetime(2026, 4, 30, 23, 59)
    star = star_of(spark, [customer(1)], [product(1)], [order(1, 1, 1, when=late),
                                                        order(2, 1, 1, when=dt.datetime(2026, 5, 1))])
    trend = analytics.orders_over_time(star, AS_OF).collect()
    assert [(r["year"], r["month_number"], r["order_count"]) for r in trend] == [(2026, 4, 1)]
    assert findings(spark, star)[21] == 1


def test_price_mismatch_is_strictly_above_one(spark):
    star = star_of(spark, [customer(1)], [product(1, price="10.00")],
                   [order(1, 1, 1, price="11.00"), order(2, 1, 1, price="11.01"), order(3, 1, None, price="50.00")])
    assert findings(spark, star)[22] == 1


def test_duplicate_emails_count_groups_exactly(spark):
    rows = [customer(1, email="x@example.com"), customer(2, email="x@example.com"),
            customer(3, email="x@example.com"), customer(4, email="X@example.com")]
    star = star_of(spark, rows, [product(1)], [])
    assert findings(spark, star)[3] == 1
    flags = {r["customer_id"]: r["failed"] for r in audit.customer_issue_flags(star, AS_OF).collect()}
    assert "Duplicate emails" in flags[1] and "Duplicate emails" not in flags[4]


def test_email_with_trailing_newline_is_malformed(spark):
    star = star_of(spark, [customer(1, email="a@example.com\n"), customer(2, email="b@example.com")], [product(1)], [])
    assert findings(spark, star)[2] == 1


def test_null_empty_and_space_categories_are_three_uncategorised_rows(spark):
    prods = [product(1, category=None), product(2, category=""), product(3, category=" "), product(4)]
    star = star_of(spark, [customer(1)], prods, [order(i, 1, i) for i in range(1, 5)])
    rows = analytics.revenue_by_category(star).collect()
    assert sorted(r["category"] for r in rows) == ["Kitchen", "Uncategorised", "Uncategorised", "Uncategorised"]
    cats = [r["category"] for r in analytics.distinct_categories(star).collect()]
    assert cats == ["", " ", "Kitchen"]


def test_customer_without_lines_is_searchable_but_not_a_top_customer(spark):
    star = star_of(spark, [customer(1, first="Kara"), customer(2, first="Kay")], [product(1)], [order(1, 1, 1)])
    found = {r["customer_id"]: (r["orders"], r["total_spent"]) for r in
             analytics.search_customers(star, q="ka", country="AU", limit=10).collect()}
    assert found[2] == (0, Decimal("0.00"))
    top = [r["full_name"] for r in analytics.top_customers(star).collect()]
    assert top == ["Kara Lee"]


def test_search_unknown_returns_sentinel_lines_only_in_order_search(spark):
    star = star_of(spark, [customer(1)], [product(1)], [order(1, 77, 1), order(2, 1, 55)])
    orders = {r["order_id"] for r in analytics.search_orders(star, q="unknown").collect()}
    assert orders == {1, 2}
    assert analytics.search_customers(star, q="unknown").count() == 0
    assert analytics.search_products(star, q="unknown").count() == 0


def test_like_wildcards_match(spark):
    star = star_of(spark, [customer(1, first="ABC")], [product(1)], [])
    assert analytics.search_customers(star, q="a_c").count() == 1
    assert analytics.search_customers(star, q="a%c").count() == 1
    assert analytics.search_customers(star, q="a\\_c").count() == 0


def test_search_limit_outside_bounds_fails(spark):
    star = star_of(spark, [customer(1)], [product(1)], [])
    with pytest.raises(ValueError):
        analytics.search_customers(star, limit=201)
    with pytest.raises(ValueError):
        analytics.search_orders(star, limit=-1)


def test_empty_sources_give_sentinels_and_a_clean_audit(spark):
    star = star_of(spark, [], [], [])
    assert star.dim_customer.count() == 1 and star.dim_product.count() == 1
    assert analytics.kpis(star).first()["total_revenue"] is None
    f = findings(spark, star)
    assert len(f) == 24 and sum(f.values()) == 0


def test_calendar_week_and_weekday_rules(spark):
    day = build_dim_date(spark).where("date_sk = 20210103").first()
    assert (day["day_of_week"], day["week_of_year"], day["year"], day["is_weekend"]) == (1, 53, 2021, True)
    assert build_dim_date(spark).count() == 4384
    padded = build_dim_date(spark, profile="padded")
    counts = padded.where("date_sk <> -1").selectExpr(
        "sum(CAST(day_name <> trim(day_name) AS INT)) d", "sum(CAST(month_name <> trim(month_name) AS INT)) m").first()
    assert (counts["d"], counts["m"]) == (3756, 4023)


def test_order_flags_use_the_customer_name(spark):
    rows = [customer(1, first=None, last=None), customer(2)]
    star = star_of(spark, rows, [product(1)], [order(1, 1, 1), order(2, 99, 1), order(3, 2, 1, qty=0, when=None)])
    flags = {r["order_id"]: r["flags"] for r in audit.order_issue_flags(star).collect()}
    assert flags == {1: ["UNKNOWN cust"], 2: [], 3: ["ZERO qty", "NO DATE"]}


def test_product_flags(spark):
    prods = [product(1), product(2, price=None, sku="", name=""), product(3, price="-1.00", stock=-1),
             product(4, price="0.00", sku=" ")]
    star = star_of(spark, [customer(1)], prods, [])
    flags = {r["product_id"]: r["flags"] for r in audit.product_issue_flags(star).collect()}
    assert flags == {1: ["CLEAN"], 2: ["NULL price", "NULL sku", "NULL name"], 3: ["NEG price", "NEG stock"],
                     4: ["ZERO price"]}


def test_strict_load_rejects_long_strings_and_defaults_missing_columns(spark):
    from pyspark.sql import functions as F

    from starlens.sources.readers import conform_schema

    raw = spark.createDataFrame([(1, "SKU-0001"), (2, "SKU-" + "9" * 30)], "id long, sku string")
    loaded = conform_schema(raw, PRODUCTS, defaults={"created_at": F.localtimestamp()})
    assert loaded.where("created_at IS NOT NULL").count() == 2
    assert loaded.schema == PRODUCTS or [f.dataType for f in loaded.schema] == [f.dataType for f in PRODUCTS]
    strict = conform_schema(raw, PRODUCTS, max_lengths={"sku": 20})
    with pytest.raises(Exception):
        strict.collect()


def test_dashboard_positions_follow_each_panel_order(spark):
    import json

    prods = [product(1, category="B"), product(2, category="A"), product(3, category=None), product(4, category=" ")]
    star = star_of(spark, [customer(1)], prods, [order(i, 1, i, price="10.00") for i in range(1, 5)])
    rows = analytics.dashboard_refresh(star, AS_OF).where("panel = 'revenue_by_category'").orderBy("position").collect()
    labels = [json.loads(r["payload"])["category"] for r in rows]
    assert [r["position"] for r in rows] == [1, 2, 3, 4]
    assert labels == ["A", "B", "Uncategorised", "Uncategorised"]


def test_unicode_whitespace_names_and_ascii_only_emails(spark):
    # Made-up customers with odd characters for the test.
    rows = [customer(1, first=" Ann　", last="\tLee\n", email="ann@EXAMPLE.COM"),
            customer(2, first="Bo", last="Wu", email="boſ@example.com"),
            customer(3, first="Cy", last="Ng", email="cy@example.c0m"),
            customer(4, first="Élodie", last="Roux", email="el@example.com")]
    star = star_of(spark, rows, [product(1)], [])
    names = {r["customer_id"]: r["full_name"] for r in star.dim_customer.collect()}
    assert names[1] == "Ann Lee"
    flags = {r["customer_id"]: r["failed"] for r in audit.customer_issue_flags(star, AS_OF).collect()}
    assert "Bad email format" not in flags[1]
    assert "Bad email format" in flags[2] and "Bad email format" in flags[3]
    found = [r["customer_id"] for r in analytics.search_customers(star, q="élo").collect()]
    assert found == [4]
