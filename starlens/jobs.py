"""Runnable jobs over a folder of source tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` (one
``<name>.parquet`` per table) and returns a DataFrame. Jobs that stage or publish tables
write under a fresh folder inside the session's ``spark.checkpoint.dir``.

The retail sources are a snapshot taken on ``AS_OF``; date-relative checks use it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators import defects
from starlens.plans import (
    analytics, approx, audit, audit_trend as trend, cohorts, cube, feeds, history, learn, persons, profiling,
    relationships, releases, synth, trusted)
from starlens.plans.database_audit import ORDER_RULES, audit_database
from starlens.plans.star import (
    LOOKUPS,
    Star,
    build_dim_customer,
    build_dim_date,
    build_dim_product,
    build_fact_orders,
    build_star_frames,
    publish_star,
    read_star,
    snapshot_star,
    star_row_counts,
    validate_star,
)
from starlens.session import new_run_dir, work_root
from starlens.sources.layers import create_table, read_table, store_changes
from starlens.sources.readers import Sources, read_sources, read_stored, scan_source, table_path
from starlens.sources.tables import export_json, files_state, find_version
from starlens.streaming import feed

# Snapshot date of the retail source tables.
AS_OF = dt.date(2026, 4, 30)
# Last day of the change feeds.
FEEDS_END = dt.date(2026, 5, 31)
# Part of a published star's identity; raise it when the same sources give another star.
STAR_FORMAT = 1
# First day of the purchases that retention follows.
RETENTION_START = dt.date(2022, 1, 1)
SOURCE_TABLES = ("src_customers", "src_products", "src_orders")
ORDER_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")


def sources(spark: SparkSession, data_dir: str) -> Sources:
    return read_sources(spark, data_dir)


def star(spark: SparkSession, data_dir: str, profile: str = "clean", numbered: bool = False,
         lookups: Sequence[str] = LOOKUPS, keys: bool = True) -> Star:
    """The star of the sources in ``data_dir``: the published one if it is up to date,
    otherwise lazy frames over the sources.

    For the latter, queries that never read ``order_sk`` take the fact without it
    (``numbered=False``), and name in ``lookups`` the dimension keys they read; those of
    attributes alone need no numbered dimensions (``keys=False``).
    """
    published = published_star(spark, data_dir) if profile == "clean" else None
    return published or build_star_frames(spark, read_sources(spark, data_dir), profile, numbered=numbered,
                                          lookups=lookups, keys=keys)


def source_state(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a source table does, or the way in which the star is made from them."""
    return f"{STAR_FORMAT}-{files_state(spark, [table_path(data_dir, name) for name in SOURCE_TABLES])}"


def published_star(spark: SparkSession, data_dir: str) -> Star | None:
    """The published star made from the sources as they are now, if there is one."""
    root = star_root(spark, data_dir)
    version = find_version(spark, root, made_from=source_state(spark, data_dir))
    return read_star(spark, root, version) if version else None


def served_star(spark: SparkSession, data_dir: str) -> Star:
    """The published star, made first if there is none for the current sources, so that every
    result computed from it sees one consistent version."""
    return published_star(spark, data_dir) or publish_sources(spark, data_dir)


def publish_sources(spark: SparkSession, data_dir: str) -> Star:
    """Build, validate and publish the star of the sources, with their length report."""
    src, state = sources(spark, data_dir), source_state(spark, data_dir)
    extra = {"length_violations": profiling.declared_length_violations(src)}
    return publish_star(spark, build_star_frames(spark, src), star_root(spark, data_dir), extra, made_from=state)[1]


# Star build -----------------------------------------------------------------------------

def build_dim_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension (clean profile): every source customer keyed 1..N by id, plus Unknown."""
    return build_dim_customer(sources(spark, data_dir).customers, "clean")


def build_dim_customer_padded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension as the SQL loader builds it: looser full name, fuller Unknown member."""
    return build_dim_customer(sources(spark, data_dir).customers, "padded")


def build_dim_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: every source product keyed 1..N by id, plus Unknown Product."""
    return build_dim_product(sources(spark, data_dir).products)


def build_dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension: one row per day of 2020-2031 plus the No Date member."""
    return build_dim_date(spark)


def build_fact_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line fact: one row per source line with surrogate keys, date key and exact line total."""
    src = sources(spark, data_dir)
    return build_fact_orders(src.orders, build_dim_customer(src.customers), build_dim_product(src.products),
                             rows=src.orders.count())


def validate_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating rows per key constraint of the star built from the sources."""
    return validate_star(star(spark, data_dir, numbered=True))


def star_root(spark: SparkSession, data_dir: str) -> str:
    """The folder holding the published star versions of the sources in ``data_dir``."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/starlens/stars/{digest}"


def build_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, validate and publish the star as the next version under the sources'
    star folder (replacing the earlier one for readers); row count per table."""
    return star_row_counts(publish_sources(spark, data_dir))


# Dashboard and search --------------------------------------------------------------------

def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard headline figures: all lines, positive revenue, active customers, priced products."""
    return analytics.kpis(star(spark, data_dir, lookups=["customer_sk"]))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive revenue and lines per raw product category, largest first."""
    return analytics.revenue_by_category(star(spark, data_dir, lookups=["product_sk"]))


def orders_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count and revenue of positive, dated lines up to the snapshot date."""
    return analytics.orders_over_time(star(spark, data_dir, lookups=[]), AS_OF)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten known customers with the largest positive spend."""
    return analytics.top_customers(star(spark, data_dir, lookups=["customer_sk"]), 10)


def search_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer search ('ka' in Australia) with line counts and positive spend."""
    return analytics.search_customers(star(spark, data_dir, lookups=["customer_sk"]), q="ka", country="AU", limit=200)


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product search ('steel' in Kitchen) with line counts."""
    return analytics.search_products(star(spark, data_dir, lookups=["product_sk"]), q="steel", category="Kitchen", limit=200)


def search_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line search ('kettle', first quarter of 2026), newest first."""
    return analytics.search_orders(star(spark, data_dir), q="kettle", date_from=dt.date(2026, 1, 1),
                                   date_to=dt.date(2026, 3, 31), limit=500)


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries present on real customers, for a filter menu."""
    return analytics.distinct_countries(star(spark, data_dir, lookups=[], keys=False))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories present on real products, blanks kept, for a filter menu."""
    return analytics.distinct_categories(star(spark, data_dir, lookups=[], keys=False))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four dashboard panels from one star snapshot, as tagged JSON rows."""
    return analytics.dashboard_refresh(served_star(spark, data_dir), AS_OF)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive lines and revenue under each dashboard panel's own filter."""
    return analytics.revenue_reconciliation(star(spark, data_dir), AS_OF)


def value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend band of every customer and line-total band of every order line."""
    return analytics.value_bands(star(spark, data_dir, lookups=["customer_sk"]))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who bought again, by month of first purchase and months since."""
    src = sources(spark, data_dir)
    return cohorts.cohort_retention(src.orders, src.customers, RETENTION_START, AS_OF)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines and buyers by month, country and category with all subtotals, stored."""
    return cube.store_cube(spark, cube.revenue_cube(star(spark, data_dir)), new_run_dir(spark, "revenue-cube"))


def export_top_customers_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top customers as JSON lines to a fresh folder and return them."""
    s = star(spark, data_dir, lookups=["customer_sk"])
    top = analytics.top_customers(s, 10)
    path = new_run_dir(spark, "export") + "/top_customers"
    export_json(top.drop("position").coalesce(1), path)
    return analytics.export_top_customers(s, 10)


# Audit -------------------------------------------------------------------------------------

def audit_customer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight quality checks on the customer dimension."""
    return audit.audit_customer_checks(star(spark, data_dir, lookups=[], keys=False), AS_OF)


def audit_product_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six quality checks on the product dimension."""
    return audit.audit_product_checks(star(spark, data_dir, lookups=[], keys=False), AS_OF)


def audit_fact_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight quality checks on order-line facts."""
    return audit.audit_fact_checks(star(spark, data_dir), AS_OF)


def _written_findings(spark: SparkSession, findings: DataFrame) -> DataFrame:
    path = new_run_dir(spark, "findings")
    findings.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("rule_order")


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 checks on the published star; the findings table is written, then returned."""
    return _written_findings(spark, audit.run_audit(served_star(spark, data_dir), AS_OF))


def run_audit_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 checks on a star built by the SQL loader's rules (padded calendar)."""
    padded = snapshot_star(spark, star(spark, data_dir, "padded"), new_run_dir(spark, "snapshot"))
    return _written_findings(spark, audit.run_audit(padded, AS_OF))


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the 24-check audit."""
    return audit.audit_summary(audit.run_audit(star(spark, data_dir), AS_OF))


def audit_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit roll-up per star table."""
    return audit.audit_by_table(audit.run_audit(star(spark, data_dir), AS_OF))


def product_issue_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue badges per product, or CLEAN."""
    return audit.product_issue_flags(star(spark, data_dir))


def order_issue_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue badges per order line."""
    return audit.order_issue_flags(star(spark, data_dir, lookups=["customer_sk"]))


def customer_issue_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the labels of the customer checks its row fails."""
    return audit.customer_issue_flags(star(spark, data_dir), AS_OF)


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: activity, positive spend, spend band and failed checks."""
    return audit.customer_scorecard(star(spark, data_dir, lookups=["customer_sk"]), AS_OF)


def quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact defect counts per order month, undated lines apart."""
    return audit.quality_by_month(star(spark, data_dir), AS_OF)


def reconcile_source_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source against star row counts, and Unknown-key lines against their causes."""
    src = sources(spark, data_dir)
    return profiling.reconcile_source_star(src, build_star_frames(spark, src, numbered=False))


def publish_trusted_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a star of the rows that pass every ERROR check; all others with their reasons."""
    return trusted.publish_trusted_star(spark, sources(spark, data_dir), AS_OF, new_run_dir(spark, "trusted-star"))


def audit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 checks on every day of the change feeds, from one full audit and the changes."""
    src, root = sources(spark, data_dir), new_run_dir(spark, "audit-trend")
    trend.start_trend(root, served_star(spark, data_dir), src, AS_OF)
    trend.add_changes(spark, root, src, _feed(spark, data_dir, "order_feed"), _feed(spark, data_dir, "customer_updates"))
    return trend.read_trend(spark, root, AS_OF + dt.timedelta(days=1), FEEDS_END)


# Generic audit of the source layer --------------------------------------------------------

def _numeric(spark: SparkSession, data_dir: str):
    return profiling.numeric_columns(sources(spark, data_dir))


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored column of the three sources with position, type and table rows."""
    return profiling.table_inventory(read_stored(spark, data_dir, SOURCE_TABLES))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and rate of every stored column of the three sources."""
    return profiling.null_profile(read_stored(spark, data_dir, SOURCE_TABLES))


def duplicate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the source columns meant to be unique."""
    return profiling.duplicate_values(profiling.retail_unique_columns(sources(spark, data_dir)))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of impossible values per rule across the sources."""
    tables = profiling.source_tables(sources(spark, data_dir))
    return profiling.range_violations(tables, profiling.range_rules(AS_OF))


def statistical_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR fences from exact quartiles, with outlier counts, for price, quantity and unit price."""
    return profiling.statistical_outliers(_numeric(spark, data_dir))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR fences from approximate quartiles, with outlier counts consistent with them."""
    return profiling.approx_outlier_fences(_numeric(spark, data_dir))


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-sigma outlier counts for price, quantity and unit price."""
    return profiling.zscore_outliers(_numeric(spark, data_dir))


def sigma_clipped_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust mean and spread of list and unit prices by repeated three-sigma clipping."""
    src = sources(spark, data_dir)
    return profiling.sigma_clipped_stats([("src_products", src.products, "price"),
                                          ("src_orders", src.orders, "unit_price")])


def pattern_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails and SKUs checked against their formats."""
    return profiling.pattern_violations(profiling.retail_patterns(sources(spark, data_dir)))


def phone_digit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose phone has too few or too many digits."""
    return profiling.phone_digit_violations(sources(spark, data_dir).customers)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line foreign keys without a parent, with lines per missing key."""
    return profiling.retail_orphans(sources(spark, data_dir))


def value_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose unit price differs from the list price by more than 1.00."""
    src = sources(spark, data_dir)
    return profiling.value_divergence(src.orders, src.products)


def declared_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source strings longer than their declared length."""
    return profiling.declared_length_violations(sources(spark, data_dir))


def audit_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-step source audit; the findings table is written, then returned."""
    findings = profiling.audit_findings(sources(spark, data_dir), AS_OF, read_stored(spark, data_dir, SOURCE_TABLES))
    path = new_run_dir(spark, "source-findings")
    findings.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def audit_order_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-step audit of the order database; the findings table is written, then returned."""
    path = new_run_dir(spark, "order-findings")
    audit_database(read_stored(spark, data_dir, ORDER_TABLES), ORDER_RULES).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def discover_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied foreign keys of the retail sources and of the order database."""
    found = [relationships.discover_relationships(read_stored(spark, data_dir, names)) for names in (SOURCE_TABLES, ORDER_TABLES)]
    return found[0].unionByName(found[1])


def duplicate_lineitem_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-number pairs of lineitem held by more than one row."""
    lineitem = scan_source(spark, data_dir, "lineitem")
    return profiling.duplicate_key_pairs(lineitem, ["l_orderkey", "l_linenumber"])


def profile_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic column profile (type, NULLs, distinct values) of the events table."""
    return profiling.column_profile(scan_source(spark, data_dir, "events"))


# Approximate measures for very large facts -------------------------------------------------

def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known customers per order month, sketched for large months."""
    return approx.monthly_active_customers(star(spark, data_dir, lookups=["customer_sk"]))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of order-line unit prices."""
    return approx.price_quantiles(sources(spark, data_dir).orders)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products on the most order lines."""
    return approx.top_products(sources(spark, data_dir).orders)


# Change feeds -----------------------------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_source(spark, data_dir, name)


def merge_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order lines of the snapshot, then only what the feed changes in them."""
    root = new_run_dir(spark, "orders")
    create_table(sources(spark, data_dir).orders, root)
    feeds.apply_order_feed(root, _feed(spark, data_dir, "order_feed"))
    return read_table(spark, root, "id")


def merge_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customers of the snapshot, then only the changed and new ones."""
    root = new_run_dir(spark, "customers")
    create_table(sources(spark, data_dir).customers, root)
    store_changes(_feed(spark, data_dir, "customer_updates"), root, "id", "change_seq")
    return read_table(spark, root, "id")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned customer history with validity intervals, from snapshot and changes."""
    return feeds.customer_history(sources(spark, data_dir).customers, _feed(spark, data_dir, "customer_updates"))


def link_orders_to_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines tied to the customer version in force when they were placed."""
    src = sources(spark, data_dir)
    orders = feeds.merge_order_feed(src.orders, _feed(spark, data_dir, "order_feed"))
    return history.publish_history(spark, new_run_dir(spark, "history"), orders, customer_history(spark, data_dir))


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dimension, then the customers that changes touch, keeping all keys."""
    root = new_run_dir(spark, "dim_customer")
    create_table(build_dim_customer(sources(spark, data_dir).customers), root)
    feeds.apply_to_dimension(spark, root, _feed(spark, data_dir, "customer_updates"))
    return read_table(spark, root, "customer_sk")


def refresh_star_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both feeds, refresh and publish the star, rerun the audit; rows per table."""
    src = sources(spark, data_dir)
    root = new_run_dir(spark, "star")
    star_ = feeds.refreshed_star(spark, src, _feed(spark, data_dir, "order_feed"),
                                 _feed(spark, data_dir, "customer_updates"), build_dim_customer(src.customers))
    published, _ = feeds.refresh_and_audit(spark, root, star_, AS_OF)
    return star_row_counts(published)


def compare_star_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures and audit of the star before and after the change feeds, side by side."""
    src, root = sources(spark, data_dir), new_run_dir(spark, "releases")
    _, before = publish_star(spark, build_star_frames(spark, src), root, release="before the feeds")
    after = feeds.refreshed_star(spark, src, _feed(spark, data_dir, "order_feed"),
                                 _feed(spark, data_dir, "customer_updates"), before.dim_customer)
    publish_star(spark, after, root, release="after the feeds")
    return releases.compare_releases(spark, root, ("before the feeds", AS_OF), ("after the feeds", FEEDS_END))


def _feed_stream(spark: SparkSession, data_dir: str):
    return feed.feed_stream(spark, data_dir, "order_feed.parquet")


def land_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order feed, read as a stream, exactly once into a table."""
    run = new_run_dir(spark, "landing")
    return feed.land_order_feed(spark, _feed_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint")


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming daily new-line count and positive revenue, late lines apart."""
    run = new_run_dir(spark, "daily-revenue")
    return feed.stream_daily_revenue(spark, _feed_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint")


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming daily quality counts of incoming order changes."""
    run = new_run_dir(spark, "feed-quality")
    return feed.stream_feed_quality(spark, _feed_stream(spark, data_dir), sources(spark, data_dir).customers,
                                    f"{run}/table", f"{run}/checkpoint")


def stream_order_feed_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a stored order fact current from the feed read as a stream."""
    src = sources(spark, data_dir)
    run = new_run_dir(spark, "fact-stream")
    # Every micro-batch looks keys up, so the dimensions are computed once.
    dim_c = build_dim_customer(src.customers).select("customer_id", "customer_sk").checkpoint()
    dim_p = build_dim_product(src.products).select("product_id", "product_sk").checkpoint()
    initial = build_fact_orders(src.orders, dim_c, dim_p, numbered=False)
    return feed.stream_order_feed_to_fact(spark, _feed_stream(spark, data_dir), f"{run}/table",
                                          f"{run}/checkpoint", initial, dim_c, dim_p)


# Defect injection and generation ------------------------------------------------------------

def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null a tenth of customer countries, reproducibly."""
    return defects.inject_nulls(sources(spark, data_dir).customers, "country", 0.10, seed=42)


def corrupt_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break 4% of customer emails with one of four faults."""
    return defects.corrupt_emails(sources(spark, data_dir).customers, "email", 0.04, seed=42)


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn 2% of order quantities into outliers of 10,000 to 99,999."""
    return defects.inject_outliers(sources(spark, data_dir).orders, "quantity", 0.02, 10_000, 99_999, seed=42)


def inject_duplicate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy earlier products' SKUs into 5% of products."""
    return defects.inject_duplicates(sources(spark, data_dir).products, "sku", 0.05, seed=42)


def inject_range_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero or negative prices and negative stock for shares of products."""
    products = sources(spark, data_dir).products
    priced = defects.inject_range_errors(products, "price", 0.05, 0.05, (-100.0, -0.01), step=0.01, seed=42)
    return defects.inject_range_errors(priced, "stock", 0.0, 0.05, (-50, -1), seed=42)


def inject_date_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move shares of birthdates to 2099-12-31 or into the 1880s."""
    return defects.inject_date_errors(sources(spark, data_dir).customers, "birthdate", 0.02, 0.02, seed=42)


def inject_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point 4% of order lines at customers that do not exist."""
    src = sources(spark, data_dir)
    largest = src.customers.agg(F.max("id")).first()[0] or 0
    return defects.inject_orphans(src.orders, "customer_id", 0.04, largest, seed=42)


def inject_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flip or inflate 5% and 5% of unit prices."""
    return defects.inject_price_drift(sources(spark, data_dir).orders, "unit_price", 0.05, 0.05, seed=42)


def generate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate dirty sources as large as the customer table in ``data_dir`` (seed 42),
    write them to a fresh folder, and profile what was written."""
    rows = sources(spark, data_dir).customers.count()
    out = new_run_dir(spark, "generated")
    generated = synth.generate_dataset(spark, rows, 42, AS_OF, out)
    return profiling.null_profile(profiling.source_tables(generated))


# Learning from the tables ------------------------------------------------------------------

def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of customers linked by a shared email or phone."""
    return learn.customer_duplicate_clusters(sources(spark, data_dir).customers)


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per likely person, credited with the orders of all their customer ids."""
    src = sources(spark, data_dir)
    return persons.publish_merged_customers(spark, new_run_dir(spark, "persons"), src.customers, src.orders)


def infer_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category of products whose category is missing or blank."""
    return learn.infer_missing_category(sources(spark, data_dir).products)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsupervised anomaly score of every order line."""
    return learn.order_anomaly_scores(star(spark, data_dir), AS_OF)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month forecast of monthly positive revenue per category."""
    return learn.revenue_forecast(star(spark, data_dir, lookups=["product_sk"]), AS_OF)
