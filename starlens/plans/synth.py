"""Distributed generation of the three dirty retail source tables.

Rows come from ``spark.range`` and every value from hash draws of (seed, column, id), so
any size can be generated in parallel and the same seed always gives the same tables.
Clean values are built first, then the defect injectors corrupt them at the documented
rates: customers ``n``, products ``max(20, n // 3)``, order lines ``3 * n``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import uniform
from starlens.operators import defects
from starlens.operators.keys import join_dimension
from starlens.sources.readers import Sources, conform_schema
from starlens.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS
from starlens.sources.tables import write_table

# The product categories of the shop.
CATEGORIES = ["Electronics", "Furniture", "Kitchen", "Stationery", "Clothing", "Sports", "Toys", "Misc"]

# Syllables from which given and family names are composed (our own lists).
NAME_STARTS = ["Al", "Be", "Ca", "Da", "El", "Fa", "Ga", "Ha", "Is", "Jo", "Ka", "Li", "Ma", "No", "Ol",
               "Pa", "Ra", "Sa", "Ta", "Va", "Wi", "Yo", "Ze"]
NAME_ENDS = ["na", "ren", "vin", "ley", "ric", "son", "ta", "mo", "lia", "der", "ton", "sa", "vic", "ra"]
COUNTRIES = ["AU", "NZ", "GB", "US", "CA", "DE", "FR", "IE", "IN", "JP", "SG", "BR"]
DOMAINS = ["example.com", "example.org", "example.net", "mail.example"]

# Product names: an adjective, a material and a noun typical of the category.
ADJECTIVES = ["Compact", "Deluxe", "Eco", "Premium", "Rugged", "Slimline", "Smart", "Classic", "Mini", "Heavy-duty"]
MATERIALS = ["steel", "bamboo", "ceramic", "cotton", "oak", "glass", "rubber", "wool", "copper", "recycled"]
NOUNS = {
    "Electronics": ["headphones", "charger", "speaker", "keyboard", "monitor"],
    "Furniture": ["chair", "desk", "bookshelf", "stool", "sofa"],
    "Kitchen": ["kettle", "toaster", "blender", "frying pan", "knife set"],
    "Stationery": ["notebook", "pen set", "stapler", "planner", "desk organiser"],
    "Clothing": ["jacket", "t-shirt", "scarf", "hoodie", "socks"],
    "Sports": ["yoga mat", "dumbbell", "football", "water bottle", "tennis racket"],
    "Toys": ["puzzle", "building blocks", "plush bear", "kite", "train set"],
    "Misc": ["umbrella", "candle", "gift card", "keyring", "backpack"],
}


def _pick(values: list[str], draw: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(draw * len(values)) + 1).cast("int"))


def _u(seed: int, tag: str) -> Column:
    return uniform(seed, tag, "id")


def generate_customers(spark: SparkSession, n: int, seed: int, as_of: dt.date) -> DataFrame:
    """``n`` dirty customers: 3% NULL names and country, 2% NULL phone, 8% NULL email,
    4% repeated and 4% malformed emails, 2% future and 2% 1880s birthdates, 2% future
    signups."""
    base = spark.range(1, n + 1)
    first = F.concat(_pick(NAME_STARTS, _u(seed, "first1")), _pick(NAME_ENDS, _u(seed, "first2")))
    last = F.concat(_pick(NAME_STARTS, _u(seed, "last1")), _pick(NAME_ENDS, _u(seed, "last2")),
                    _pick(NAME_ENDS, _u(seed, "last3")))
    span = (as_of - dt.date(2020, 1, 1)).days
    def digits(tag: str, width: int) -> Column:
        return F.floor(_u(seed, tag) * 10 ** width).cast("int")

    phone = F.format_string("04%02d %03d %03d", digits("ph1", 2), digits("ph2", 3), digits("ph3", 3))
    domain = _pick(DOMAINS, _u(seed, "dom"))
    age_days = (F.lit(18 * 365) + F.floor(_u(seed, "age") * 62 * 365)).cast("int")
    signup_days = F.floor(_u(seed, "signup") * (span + 1)).cast("int")
    clean = base.select(
        "id",
        first.alias("first_name"),
        last.alias("last_name"),
        F.lower(F.format_string("%s.%s%d@%s", first, last, F.col("id"), domain)).alias("email"),
        phone.alias("phone"),
        F.date_sub(F.lit(as_of), age_days).alias("birthdate"),
        F.date_add(F.lit(dt.date(2020, 1, 1)), signup_days).alias("signup_date"),
        _pick(COUNTRIES, _u(seed, "country")).alias("country"),
    )
    df = conform_schema(clean, CUSTOMERS)
    for column, rate in (("first_name", 0.03), ("last_name", 0.03), ("country", 0.03), ("phone", 0.02)):
        df = defects.inject_nulls(df, column, rate, seed=seed)
    df = defects.inject_date_errors(df, "birthdate", 0.02, 0.02, seed=seed)
    df = defects.inject_date_errors(df, "signup_date", 0.02, 0.0, seed=seed)
    df = defects.inject_nulls(df, "email", 0.08, seed=seed)
    df = defects.inject_duplicates(df, "email", 0.04, seed=seed)
    return defects.corrupt_emails(df, "email", 0.04, seed=seed)


def generate_products(spark: SparkSession, n: int, seed: int, as_of: dt.date) -> DataFrame:
    """``n`` dirty products: 5% NULL and 5% repeated SKUs, 5% NULL names, 3% NULL
    categories, prices 5% negative, 5% zero, 5% NULL and 2% outliers, 5% negative stock."""
    base = spark.range(1, n + 1)
    category = _pick(CATEGORIES, _u(seed, "category"))
    nouns = F.create_map(*[x for c in CATEGORIES for x in (F.lit(c), F.array(*[F.lit(w) for w in NOUNS[c]]))])
    noun = F.element_at(nouns[category], (F.floor(_u(seed, "noun") * 5) + 1).cast("int"))
    name = F.concat_ws(" ", _pick(ADJECTIVES, _u(seed, "adj")), _pick(MATERIALS, _u(seed, "mat")), noun)
    price_cents = F.lit(99) + F.floor(_u(seed, "price") * (199_999 - 99 + 1))
    clean = base.select(
        "id",
        F.format_string("SKU-%04d", F.col("id")).alias("sku"),
        name.alias("name"),
        category.alias("category"),
        (price_cents / 100).cast("decimal(10,2)").alias("price"),
        F.floor(_u(seed, "stock") * 501).cast("int").alias("stock"),
        (F.lit(dt.datetime.combine(as_of, dt.time())) - F.make_interval(
            F.lit(0), F.lit(0), F.lit(0), F.floor(_u(seed, "created") * 5 * 365).cast("int"))).alias("created_at"),
    )
    df = conform_schema(clean, PRODUCTS)
    df = defects.inject_nulls(df, "sku", 0.05, seed=seed)
    df = defects.inject_duplicates(df, "sku", 0.05, seed=seed)
    df = defects.inject_nulls(df, "name", 0.05, seed=seed)
    df = defects.inject_nulls(df, "category", 0.03, seed=seed)
    df = defects.inject_range_errors(df, "price", 0.05, 0.05, (-100.0, -0.01), step=0.01, seed=seed)
    df = defects.inject_nulls(df, "price", 0.05, seed=seed, offset=0.10)
    df = defects.inject_outliers(df, "price", 0.02, 50_000, 999_999, seed=seed)
    return defects.inject_range_errors(df, "stock", 0.0, 0.05, (-50, -1), seed=seed)


def generate_orders(spark: SparkSession, n: int, customers: DataFrame, products: DataFrame, seed: int,
                    as_of: dt.date) -> DataFrame:
    """``n`` dirty order lines priced from ``products``: 4% orphan and 4% NULL customers,
    4% NULL products, quantities 5% zero, 5% negative and 2% outliers, unit prices 5%
    flipped and 5% inflated, 4% future and 3% NULL order times."""
    counts = customers.agg(F.max("id").alias("c"), F.count(F.lit(1)).alias("nc")).first()
    n_products = products.count()
    max_customer = counts["c"] or 0
    start = dt.datetime(2022, 1, 1)
    end = dt.datetime.combine(as_of, dt.time(23, 59, 59))
    seconds = int((end - start).total_seconds())
    base = spark.range(1, n + 1)
    lines = base.select(
        "id",
        (F.floor(_u(seed, "cust") * max(counts["nc"], 1)) + 1).cast("long").alias("customer_id"),
        (F.floor(_u(seed, "prod") * max(n_products, 1)) + 1).cast("long").alias("product_id"),
        (F.floor(_u(seed, "qty") * 20) + 1).cast("int").alias("quantity"),
        (F.lit(start) + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0),
                                        F.floor(_u(seed, "when") * seconds))).alias("ordered_at"),
    )
    priced = join_dimension(lines, products, "product_id", "id", {"price": "__list"}, salt_by=["id"])
    fallback = ((F.lit(100) + F.floor(_u(seed, "fallback") * 19_901)) / 100).cast("decimal(10,2)")
    priced = priced.withColumn("unit_price", F.when(F.col("__list") > 0, F.col("__list")).otherwise(fallback))
    df = conform_schema(priced, ORDERS)
    df = defects.inject_orphans(df, "customer_id", 0.04, max_customer, seed=seed)
    df = defects.inject_nulls(df, "customer_id", 0.04, seed=seed, offset=0.5)
    df = defects.inject_nulls(df, "product_id", 0.04, seed=seed)
    df = defects.inject_range_errors(df, "quantity", 0.05, 0.05, (-20, -1), seed=seed)
    df = defects.inject_outliers(df, "quantity", 0.02, 10_000, 99_999, seed=seed)
    df = defects.inject_price_drift(df, "unit_price", 0.05, 0.05, seed=seed)
    u, v = uniform(seed, "late:ordered_at", "id"), uniform(seed, "late:value", "id")
    future = F.lit(end) + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.floor(v * 5 * 365).cast("int") + 1)
    df = df.withColumn("ordered_at", F.when(u < 0.04, future).otherwise(F.col("ordered_at")).cast("timestamp_ntz"))
    return defects.inject_nulls(df, "ordered_at", 0.03, seed=seed, offset=0.5)


def generate_dataset(spark: SparkSession, rows: int, seed: int, as_of: dt.date, out_dir: str | None = None) -> Sources:
    """Generate the three sources (``rows`` customers). Given ``out_dir``, each table is
    written as ``<out_dir>/<table>.parquet`` before the next one is derived from it, and
    the written tables are returned."""
    def stored(name: str, df: DataFrame) -> DataFrame:
        if out_dir is None:
            return df
        path = f"{out_dir}/{name}.parquet"
        write_table(df, path)
        return spark.read.parquet(path)

    customers = stored("src_customers", generate_customers(spark, rows, seed, as_of))
    products = stored("src_products", generate_products(spark, max(20, rows // 3), seed, as_of))
    orders = stored("src_orders", generate_orders(spark, 3 * rows, customers, products, seed, as_of))
    return Sources(customers, products, orders)
