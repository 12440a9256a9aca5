"""Dashboard, search and reconciliation queries over the star.

"Positive" lines are those with ``line_total > 0``; the sign of the product decides, so a
negative quantity at a negative price counts as revenue. Fact aggregates are computed per
key before joining dimensions, so the largest table is never shuffled row by row and hot
customers or products cost one partial-aggregate row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions.columns import band, contains_ci, count_if, date_key_literal
from starlens.operators.frames import combine_one_row, union_all, unpivot_structs
from starlens.operators.keys import global_row_number, join_dimension
from starlens.plans.star import NO_DATE_KEY, UNKNOWN_KEY, Star
from starlens.session import work_root
from starlens.sources.tables import json_object

MONEY_SUM = T.DecimalType(38, 2)
TREND_START = dt.date(2022, 1, 1)
UNCATEGORISED = "Uncategorised"

CUSTOMER_SEARCH_CAP = 200
PRODUCT_SEARCH_CAP = 200
ORDER_SEARCH_CAP = 500

HIGH_SPEND = 10_000
LARGE_LINE = 50_000

def positive() -> Column:
    return F.col("line_total") > 0


def _money(c: Column) -> Column:
    return c.cast(MONEY_SUM)


def _positive_sum(c: str = "line_total") -> Column:
    return F.sum(F.when(F.col(c) > 0, F.col(c)).otherwise(F.lit(0)))


def _check_limit(limit: int, cap: int) -> None:
    if not isinstance(limit, int) or limit < 0 or limit > cap:
        raise ValueError(f"limit must be between 0 and {cap}, got {limit!r}")


def key_to_date(c: str | Column) -> Column:
    """YYYYMMDD integer key back to a date; NULL for the No Date key."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != NO_DATE_KEY, F.to_date(c.cast("string"), "yyyyMMdd"))


def kpis(star: Star) -> DataFrame:
    """Headline figures: all lines, positive revenue, active customers, priced products."""
    fact = star.fact_orders.agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        _money(_positive_sum()).alias("total_revenue"),
        F.count_distinct(F.when(F.col("customer_sk") != UNKNOWN_KEY, F.col("customer_sk")))
         .cast("long").alias("active_customers"),
    )
    products = star.dim_product.agg(count_if(
        (F.col("product_sk") != UNKNOWN_KEY) & (F.col("list_price") > 0)).alias("total_products"))
    return combine_one_row(fact, products)


def revenue_by_category(star: Star) -> DataFrame:
    """Positive revenue and lines per raw category of known products.

    Groups are raw values (NULL, '' and ' ' apart); the label trims spaces and shows
    NULL or empty as Uncategorised, so labels can repeat.
    """
    return _revenue_by_category_raw(star).orderBy(
        F.col("revenue").desc(), F.col("category").asc(), F.col("raw_category").asc_nulls_first()
    ).drop("raw_category")


def _revenue_by_category_raw(star: Star) -> DataFrame:
    per_product = (star.fact_orders
                   .where(positive() & (F.col("product_sk") != UNKNOWN_KEY))
                   .groupBy("product_sk")
                   .agg(F.sum("line_total").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    categories = star.dim_product.select("product_sk", F.col("category").alias("raw_category"))
    by_raw = (per_product.join(categories, "product_sk")
              .groupBy("raw_category")
              .agg(_money(F.sum("revenue")).alias("revenue"), F.sum("orders").cast("long").alias("orders")))
    trimmed = F.trim(F.col("raw_category"))
    label = F.when(trimmed.isNull() | (trimmed == ""), F.lit(UNCATEGORISED)).otherwise(trimmed)
    return by_raw.select(label.alias("category"), "revenue", "orders", "raw_category")


def orders_over_time(star: Star, as_of: dt.date, start: dt.date = TREND_START) -> DataFrame:
    """Positive, dated lines from ``start`` to ``as_of`` inclusive, per calendar month.

    The range is applied to the integer date key, which the fact is clustered on, so the
    scan skips row groups outside it; no join to the calendar is needed.
    """
    lo, hi = date_key_literal(start), date_key_literal(as_of)
    lines = star.fact_orders.where(positive() & F.col("date_sk").between(lo, hi))
    month_key = (F.col("date_sk") / 100).cast("int")
    by_month = lines.groupBy(month_key.alias("ym")).agg(
        F.count(F.lit(1)).cast("long").alias("order_count"),
        _money(F.sum("line_total")).alias("revenue"))
    year = (F.col("ym") / 100).cast("int")
    month = F.col("ym") % 100
    return by_month.select(
        year.cast("smallint").alias("year"),
        month.cast("smallint").alias("month_number"),
        F.date_format(F.make_date(year, month, F.lit(1)), "MMMM").alias("month_name"),
        "order_count", "revenue",
    ).orderBy("year", "month_number")


def _customer_spend(fact: DataFrame) -> DataFrame:
    """Per customer key: all lines, positive lines and positive spend."""
    return fact.groupBy("customer_sk").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        count_if(positive()).alias("positive_lines"),
        _money(_positive_sum()).alias("total_spent"),
    )


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` known customers with the largest positive spend; ties by smaller key."""
    spend = (star.fact_orders.where(positive() & (F.col("customer_sk") != UNKNOWN_KEY))
             .groupBy("customer_sk")
             .agg(F.count(F.lit(1)).cast("long").alias("orders"),
                  _money(F.sum("line_total")).alias("total_spent")))
    top = spend.orderBy(F.col("total_spent").desc(), F.col("customer_sk").asc()).limit(n)
    names = star.dim_customer.select("customer_sk", "full_name", "country")
    # ``top`` has at most n rows: broadcasting it is bounded whatever the table sizes.
    joined = names.join(F.broadcast(top), "customer_sk")
    order = Window.orderBy(F.col("total_spent").desc(), F.col("customer_sk").asc())
    return joined.select(
        F.row_number().over(order).cast("int").alias("position"),
        "full_name", "country", "orders", "total_spent", "customer_sk",
    ).orderBy("position").drop("customer_sk")


def search_customers(star: Star, q: str | None = None, country: str | None = None,
                     limit: int = 50) -> DataFrame:
    """Real customers whose name or email contains ``q`` (LIKE wildcards, any case) and
    whose country equals ``country``; with all-line count and positive spend."""
    _check_limit(limit, CUSTOMER_SEARCH_CAP)
    cand = star.dim_customer.where(F.col("customer_sk") != UNKNOWN_KEY)
    if q:
        cand = cand.where(contains_ci("full_name", q) | contains_ci("email", q))
    if country:
        cand = cand.where(F.col("country") == F.lit(country))
    lines = star.fact_orders.join(cand.select("customer_sk"), "customer_sk", "left_semi")
    spend = lines.groupBy("customer_sk").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), _money(_positive_sum()).alias("total_spent"))
    out = cand.join(spend, "customer_sk", "left").select(
        "customer_sk", "customer_id", "full_name", "email", "phone", "country", "signup_date",
        F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
        F.coalesce("total_spent", F.lit(0).cast(MONEY_SUM)).alias("total_spent"))
    return out.orderBy(F.col("total_spent").desc(), F.col("customer_sk").asc()).limit(limit)


def search_products(star: Star, q: str | None = None, category: str | None = None,
                    limit: int = 50) -> DataFrame:
    """Real products whose name or SKU contains ``q`` and whose category equals
    ``category``; with the number of lines of any sign."""
    _check_limit(limit, PRODUCT_SEARCH_CAP)
    cand = star.dim_product.where(F.col("product_sk") != UNKNOWN_KEY)
    if q:
        cand = cand.where(contains_ci("name", q) | contains_ci("sku", q))
    if category:
        cand = cand.where(F.col("category") == F.lit(category))
    lines = star.fact_orders.join(cand.select("product_sk"), "product_sk", "left_semi")
    counts = lines.groupBy("product_sk").agg(F.count(F.lit(1)).cast("long").alias("orders"))
    out = cand.join(counts, "product_sk", "left").select(
        "product_sk", "product_id", "sku", "name", "category", "list_price", "stock",
        F.coalesce("orders", F.lit(0).cast("long")).alias("orders"))
    return out.orderBy(F.col("orders").desc(), F.col("product_sk").asc()).limit(limit)


def denormalised_lines(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """Fact lines with customer, product and calendar attributes, sentinels included."""
    fact = fact if fact is not None else star.fact_orders
    lines = join_dimension(fact, star.dim_customer, "customer_sk", "customer_sk",
                           {"full_name": "customer", "country": "country"}, salt_by=["order_id"])
    lines = join_dimension(lines, star.dim_product, "product_sk", "product_sk",
                           {"name": "product", "sku": "sku", "category": "category"}, salt_by=["order_id"])
    # The calendar is bounded by its date range, so broadcasting it is safe.
    calendar = star.dim_date.select(F.col("date_sk").alias("__date_sk"), F.col("full_date").alias("order_date"))
    return lines.join(F.broadcast(calendar), lines["date_sk"] == calendar["__date_sk"], "left").drop("__date_sk")


def search_orders(star: Star, q: str | None = None, date_from: dt.date | None = None,
                  date_to: dt.date | None = None, limit: int = 100) -> DataFrame:
    """Lines whose customer name, product name or SKU contains ``q``, ordered between the
    inclusive date bounds (undated lines fail any bound); newest first."""
    _check_limit(limit, ORDER_SEARCH_CAP)
    fact = star.fact_orders
    if date_from is not None or date_to is not None:
        fact = fact.where(F.col("date_sk") != NO_DATE_KEY)
    if date_from is not None:
        fact = fact.where(F.col("date_sk") >= date_key_literal(date_from))
    if date_to is not None:
        fact = fact.where(F.col("date_sk") <= date_key_literal(date_to))
    lines = denormalised_lines(star, fact)
    if q:
        lines = lines.where(contains_ci("customer", q) | contains_ci("product", q) | contains_ci("sku", q))
    return lines.select(
        "order_id", "customer", "country", "product", "sku", "category", "order_date",
        "quantity", "unit_price", "line_total",
    ).orderBy(F.col("order_date").desc_nulls_last(), F.col("order_id").asc()).limit(limit)


def distinct_countries(star: Star) -> DataFrame:
    """Distinct raw countries of real customers, in code-point order."""
    return (star.dim_customer.where((F.col("customer_sk") != UNKNOWN_KEY) & F.col("country").isNotNull())
            .select("country").distinct().orderBy("country"))


def distinct_categories(star: Star) -> DataFrame:
    """Distinct raw categories of real products (blank kept), in code-point order."""
    return (star.dim_product.where((F.col("product_sk") != UNKNOWN_KEY) & F.col("category").isNotNull())
            .select("category").distinct().orderBy("category"))


def dashboard_refresh(star: Star, as_of: dt.date, start: dt.date = TREND_START, top_n: int = 10) -> DataFrame:
    """The four dashboard panels from one star, one tagged row per panel row.

    ``payload`` is the panel row as a JSON object (decimals as numbers, NULLs as null) and
    ``position`` the row's 1-based place in its panel's order. The headline, trend and
    top-customer panels are bounded (one row, one per calendar month, ``top_n``) and are
    numbered with a window; the category panel has one row per distinct raw category,
    which dirty data does not bound, so it is numbered range by range.
    """
    def tagged(panel: str, df: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
        w = Window.orderBy(*order)
        return df.select(F.lit(panel).alias("panel"),
                         F.row_number().over(w).cast("int").alias("position"),
                         json_object(*columns).alias("payload"))

    k = kpis(star)
    # The category rows are computed once and checkpointed, so sizing and numbering them
    # do not aggregate the fact again.
    work_root(star.fact_orders.sparkSession)
    cats = _revenue_by_category_raw(star).withColumn("__neg", -F.col("revenue")).checkpoint()
    cats = global_row_number(cats, ["__neg", F.col("category"), F.col("raw_category").asc_nulls_first()],
                             "__position")
    trend = orders_over_time(star, as_of, start)
    top = top_customers(star, top_n)
    return union_all([
        tagged("kpis", k, [F.lit(1)], k.columns),
        cats.select(F.lit("revenue_by_category").alias("panel"), F.col("__position").cast("int").alias("position"),
                    json_object("category", "revenue", "orders").alias("payload")),
        tagged("orders_over_time", trend, [F.col("year"), F.col("month_number")], trend.columns),
        top.select(F.lit("top_customers").alias("panel"), F.col("position"),
                   json_object("full_name", "country", "orders", "total_spent").alias("payload")),
    ])


def export_top_customers(star: Star, n: int = 10) -> DataFrame:
    """Top customers as ``(position, json)`` rows, the shape the web layer serves."""
    top = top_customers(star, n)
    return top.select("position", json_object("full_name", "country", "orders", "total_spent").alias("json"))


def revenue_reconciliation(star: Star, as_of: dt.date, start: dt.date = TREND_START) -> DataFrame:
    """Positive lines and revenue under each dashboard panel's own filter, from one scan."""
    lo, hi = date_key_literal(start), date_key_literal(as_of)
    scopes = {
        "all lines": F.lit(True),
        "known product": F.col("product_sk") != UNKNOWN_KEY,
        "dated in range": F.col("date_sk").between(lo, hi),
        "known customer": F.col("customer_sk") != UNKNOWN_KEY,
    }
    aggs = []
    for i, cond in enumerate(scopes.values()):
        hit = positive() & cond
        aggs.append(count_if(hit).alias(f"l{i}"))
        aggs.append(_money(F.coalesce(F.sum(F.when(hit, F.col("line_total"))), F.lit(0))).alias(f"r{i}"))
    row = star.fact_orders.agg(*aggs)
    entries = [(F.lit(name), F.col(f"l{i}"), F.col(f"r{i}")) for i, name in enumerate(scopes)]
    return unpivot_structs(row, entries, ["scope", "lines", "revenue"])


def value_bands(star: Star) -> DataFrame:
    """Spend band of every real customer and line-total band of every fact line."""
    spend = star.fact_orders.groupBy("customer_sk").agg(_money(_positive_sum()).alias("amount"))
    customers = (star.dim_customer.where(F.col("customer_sk") != UNKNOWN_KEY).select("customer_sk")
                 .join(spend, "customer_sk", "left")
                 .select(F.lit("customer").alias("kind"), F.col("customer_sk").alias("entity_id"),
                         F.coalesce("amount", F.lit(0).cast(MONEY_SUM)).alias("amount")))
    customers = customers.withColumn("band", spend_band(F.col("amount")))
    lines = star.fact_orders.select(
        F.lit("line").alias("kind"), F.col("order_id").alias("entity_id"),
        F.col("line_total").cast(MONEY_SUM).alias("amount"))
    amount = F.col("amount")
    lines = lines.withColumn("band", band([("negative", amount < 0), ("large", amount > LARGE_LINE)], "other"))
    return customers.unionByName(lines)


def spend_band(amount: Column) -> Column:
    """Colour band of a customer's positive spend."""
    return band([("high", amount > HIGH_SPEND), ("positive", amount > 0)], "none")


def customer_activity(star: Star) -> DataFrame:
    """Per customer key: lines, positive lines, positive spend and first and last order day."""
    dated = F.when(F.col("date_sk") != NO_DATE_KEY, F.col("date_sk"))
    agg = star.fact_orders.groupBy("customer_sk").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        count_if(positive()).alias("positive_lines"),
        _money(_positive_sum()).alias("total_spent"),
        F.min(dated).alias("first_key"),
        F.max(dated).alias("last_key"),
    )
    return agg.select("customer_sk", "lines", "positive_lines", "total_spent",
                      key_to_date("first_key").alias("first_order"), key_to_date("last_key").alias("last_order"))
