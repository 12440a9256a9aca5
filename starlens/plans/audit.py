"""The 24 fixed quality checks on the star, their roll-ups and row-level flags.

Checks are declared as data (order, table, label, severity, and either a row predicate or
a column whose repeated values are counted). Each table's checks run fused: one
aggregation of many conditional counts per table scan, plus one grouped count per
duplicate check. Checks on a dimension skip its sentinel row, and a NULL comparison is
never a violation. Labels are output data and stay exactly as declared.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import EMAIL_PATTERN, count_if, is_blank
from starlens.operators.frames import combine_one_row, union_all, unpivot_structs
from starlens.operators.keys import join_dimension
from starlens.plans.analytics import customer_activity, spend_band
from starlens.plans.star import NO_DATE_KEY, UNKNOWN_KEY, Star

ERROR, WARNING = "ERROR", "WARNING"
PRICE_TOLERANCE = 1
FINDING_COLUMNS = ["rule_order", "table_name", "check_name", "severity", "affected"]


@dataclass(frozen=True)
class Rule:
    order: int
    table: str
    label: str
    severity: str
    predicate: Callable[[dt.date], Column] | None = None
    repeated: str | None = None  # count distinct non-NULL values held by more than one row


def _c(name: str) -> Column:
    return F.col(name)


def _lit_date(day: dt.date) -> Column:
    return F.lit(day)


def _date_key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


CUSTOMER_RULES = [
    Rule(1, "dim_customer", "NULL email", WARNING, lambda a: _c("email").isNull()),
    Rule(2, "dim_customer", "Bad email format", ERROR, lambda a: ~_c("email").rlike(EMAIL_PATTERN)),
    Rule(3, "dim_customer", "Duplicate emails", ERROR, repeated="email"),
    Rule(4, "dim_customer", "Future birthdate", ERROR, lambda a: _c("birthdate") > _lit_date(a)),
    Rule(5, "dim_customer", "Birthdate before 1900", ERROR, lambda a: _c("birthdate") < _lit_date(dt.date(1900, 1, 1))),
    Rule(6, "dim_customer", "Future signup date", ERROR, lambda a: _c("signup_date") > _lit_date(a)),
    Rule(7, "dim_customer", "NULL country", WARNING, lambda a: _c("country").isNull()),
    Rule(8, "dim_customer", "NULL first_name", WARNING, lambda a: _c("first_name").isNull()),
]

PRODUCT_RULES = [
    Rule(9, "dim_product", "Negative list price", ERROR, lambda a: _c("list_price") < 0),
    Rule(10, "dim_product", "Zero list price", WARNING, lambda a: _c("list_price") == 0),
    Rule(11, "dim_product", "Negative stock", ERROR, lambda a: _c("stock") < 0),
    Rule(12, "dim_product", "Duplicate SKUs", ERROR, repeated="sku"),
    Rule(13, "dim_product", "NULL SKU", WARNING, lambda a: _c("sku").isNull()),
    Rule(14, "dim_product", "NULL name", WARNING, lambda a: _c("name").isNull()),
]


def _price_mismatch(a: dt.date) -> Column:
    return ((_c("product_sk") != UNKNOWN_KEY)
            & (F.abs(_c("unit_price") - _c("list_price")) > PRICE_TOLERANCE))


FACT_RULES = [
    Rule(15, "fact_orders", "Negative quantity", ERROR, lambda a: _c("quantity") < 0),
    Rule(16, "fact_orders", "Zero quantity", WARNING, lambda a: _c("quantity") == 0),
    Rule(17, "fact_orders", "Negative unit price", ERROR, lambda a: _c("unit_price") < 0),
    Rule(18, "fact_orders", "Unknown customer (orphaned FK)", ERROR, lambda a: _c("customer_sk") == UNKNOWN_KEY),
    Rule(19, "fact_orders", "Unknown product (orphaned FK)", ERROR, lambda a: _c("product_sk") == UNKNOWN_KEY),
    Rule(20, "fact_orders", "No date (NULL ordered_at)", WARNING, lambda a: _c("date_sk") == NO_DATE_KEY),
    # The date key is YYYYMMDD, so comparing keys compares calendar days: a line later
    # on the as-of day itself is not in the future.
    Rule(21, "fact_orders", "Future order date", ERROR, lambda a: _c("date_sk") > _date_key(a)),
    Rule(22, "fact_orders", "Price vs list price mismatch >$1", ERROR, _price_mismatch),
]

def _padded(name: str) -> Column:
    return _c(name) != F.trim(_c(name))


DATE_RULES = [
    Rule(23, "dim_date", "Padded day_name (ETL defect)", WARNING, lambda a: _padded("day_name")),
    Rule(24, "dim_date", "Padded month_name (ETL defect)", WARNING, lambda a: _padded("month_name")),
]

RULES = CUSTOMER_RULES + PRODUCT_RULES + FACT_RULES + DATE_RULES


def _findings(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    entries = [(F.lit(r.order).cast("int"), F.lit(r.table), F.lit(r.label), F.lit(r.severity),
                F.col(f"r{r.order}").cast("long")) for r in rules]
    return unpivot_structs(counts, entries, FINDING_COLUMNS)


def run_rules(df: DataFrame, rules: list[Rule], as_of: dt.date) -> DataFrame:
    """Affected counts of ``rules`` on ``df``: predicates in one aggregation, each
    repeated-value rule as one grouped count (partial aggregation absorbs hot values)."""
    predicate_aggs = [count_if(r.predicate(as_of)).alias(f"r{r.order}") for r in rules if r.predicate]
    frames = [df.agg(*predicate_aggs)] if predicate_aggs else []
    for r in rules:
        if r.repeated:
            groups = (df.where(F.col(r.repeated).isNotNull()).groupBy(r.repeated).count()
                      .where(F.col("count") > 1))
            frames.append(groups.agg(F.count(F.lit(1)).cast("long").alias(f"r{r.order}")))
    return _findings(combine_one_row(*frames), rules)


def audit_customer_checks(star: Star, as_of: dt.date) -> DataFrame:
    dim = star.dim_customer.where(F.col("customer_sk") != UNKNOWN_KEY)
    return run_rules(dim, CUSTOMER_RULES, as_of)


def audit_product_checks(star: Star, as_of: dt.date) -> DataFrame:
    dim = star.dim_product.where(F.col("product_sk") != UNKNOWN_KEY)
    return run_rules(dim, PRODUCT_RULES, as_of)


def _fact_rule_counts(star: Star, as_of: dt.date, by: list[Column]) -> DataFrame:
    """Fact rule counts grouped by ``by``, from one scan of the fact.

    The price check needs the product's list price. Lines meet the dimension as keys, price
    and one flag per other rule; grouping them first would leave nearly as many rows, but wider.
    """
    row_rules = [r for r in FACT_RULES if r.order != 22]
    prices = star.dim_product.select("product_sk", "list_price")
    flags = [r.predicate(as_of).alias(f"r{r.order}") for r in row_rules]
    flagged = star.fact_orders.select(*by, "order_id", "product_sk", "unit_price", *flags)
    group_names = flagged.columns[:len(by)]
    priced = join_dimension(flagged, prices, "product_sk", "product_sk", ["list_price"], salt_by=["order_id"],
                            keys_from=star.fact_orders)
    return priced.groupBy(*group_names).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        *[count_if(F.col(f"r{r.order}")).alias(f"r{r.order}") for r in row_rules],
        count_if(_price_mismatch(as_of)).alias("r22"))


def audit_fact_checks(star: Star, as_of: dt.date) -> DataFrame:
    counts = _fact_rule_counts(star, as_of, [])
    filled = counts.select(*[F.coalesce(F.col(f"r{r.order}"), F.lit(0)).alias(f"r{r.order}") for r in FACT_RULES])
    return _findings(combine_one_row(filled), FACT_RULES)


def audit_date_checks(star: Star, as_of: dt.date) -> DataFrame:
    dim = star.dim_date.where(F.col("date_sk") != NO_DATE_KEY)
    return run_rules(dim, DATE_RULES, as_of)


def with_status(findings: DataFrame) -> DataFrame:
    status = F.when(F.col("affected") == 0, "PASS").otherwise("FAIL")
    return findings.withColumn("status", status)


def run_audit(star: Star, as_of: dt.date) -> DataFrame:
    """All 24 checks in declared order, zero counts included, with PASS or FAIL."""
    findings = union_all([
        audit_customer_checks(star, as_of),
        audit_product_checks(star, as_of),
        audit_fact_checks(star, as_of),
        audit_date_checks(star, as_of),
    ])
    return with_status(findings).orderBy("rule_order")


def audit_summary(findings: DataFrame) -> DataFrame:
    """Checks defined per severity, clean checks, and affected rows per severity."""
    is_error = F.col("severity") == ERROR
    is_warning = F.col("severity") == WARNING
    rows = findings.agg(
        count_if(is_error).alias("error_count"),
        count_if(is_warning).alias("warning_count"),
        count_if(F.col("affected") == 0).alias("clean_count"),
        F.count(F.lit(1)).cast("long").alias("total_checks"),
        F.coalesce(F.sum(F.when(is_error, F.col("affected"))), F.lit(0)).cast("long").alias("error_rows"),
        F.coalesce(F.sum(F.when(is_warning, F.col("affected"))), F.lit(0)).cast("long").alias("warning_rows"),
    )
    return rows.withColumn("total_issue_rows", F.col("error_rows") + F.col("warning_rows"))


def audit_by_table(findings: DataFrame) -> DataFrame:
    """Per table: failing errors, failing warnings, passing checks, number of checks."""
    failing = F.col("affected") > 0
    return (findings.groupBy("table_name").agg(
        count_if(failing & (F.col("severity") == ERROR)).alias("failing_errors"),
        count_if(failing & (F.col("severity") == WARNING)).alias("failing_warnings"),
        count_if(F.col("affected") == 0).alias("passes"),
        F.count(F.lit(1)).cast("long").alias("checks"),
        F.min("rule_order").alias("__first"))
        .orderBy("__first").drop("__first"))


def _flags(*conditions: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in conditions]))


def product_issue_flags(star: Star) -> DataFrame:
    """Badges per real product: one price badge, negative stock, missing SKU or name."""
    price = F.col("list_price")
    price_flag = (F.when(price.isNull(), "NULL price").when(price < 0, "NEG price")
                  .when(price == 0, "ZERO price"))
    flags = F.array_compact(F.array(
        price_flag,
        F.when(F.col("stock") < 0, "NEG stock"),
        F.when(F.col("sku").isNull() | (F.col("sku") == ""), "NULL sku"),
        F.when(F.col("name").isNull() | (F.col("name") == ""), "NULL name"),
    ))
    flags = F.when(F.size(flags) == 0, F.array(F.lit("CLEAN"))).otherwise(flags)
    return (star.dim_product.where(F.col("product_sk") != UNKNOWN_KEY)
            .select("product_sk", "product_id", flags.alias("flags")))


def order_issue_flags(star: Star) -> DataFrame:
    """Badges per fact line over quantity, price, the customer's name and the date."""
    lines = join_dimension(star.fact_orders.select("order_id", "customer_sk", "quantity", "unit_price", "date_sk"),
                           star.dim_customer, "customer_sk", "customer_sk", ["full_name"], salt_by=["order_id"])
    flags = _flags(
        (F.col("quantity") < 0, "NEG qty"),
        (F.col("quantity") == 0, "ZERO qty"),
        (F.col("unit_price") < 0, "NEG price"),
        (is_blank("full_name"), "UNKNOWN cust"),
        (F.col("date_sk") == NO_DATE_KEY, "NO DATE"),
    )
    return lines.select("order_id", flags.alias("flags"))


def customer_issue_flags(star: Star, as_of: dt.date) -> DataFrame:
    """Per real customer, the labels of the customer checks its row fails, in rule order.

    A row fails the duplicate check when another customer holds the same email. The set
    of repeated emails is joined back with hot-value salting, so one address shared by a
    large share of customers does not land in one task.
    """
    dim = star.dim_customer.where(F.col("customer_sk") != UNKNOWN_KEY)
    repeated = (dim.where(F.col("email").isNotNull()).groupBy("email").count()
                .where(F.col("count") > 1).select("email", F.lit(True).alias("__repeated")))
    marked = join_dimension(dim, repeated, "email", "email", ["__repeated"], salt_by=["customer_sk"])
    conditions = []
    for rule in CUSTOMER_RULES:
        cond = F.col("__repeated").isNotNull() if rule.repeated else rule.predicate(as_of)
        conditions.append((cond, rule.label))
    return marked.select("customer_sk", "customer_id", _flags(*conditions).alias("failed"))


def customer_scorecard(star: Star, as_of: dt.date) -> DataFrame:
    """Per real customer: activity, positive spend, spend band and failed checks."""
    activity = customer_activity(star)
    flags = customer_issue_flags(star, as_of)
    joined = flags.join(activity, "customer_sk", "left")
    return joined.select(
        "customer_sk", "customer_id",
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
        F.coalesce("positive_lines", F.lit(0).cast("long")).alias("positive_lines"),
        F.coalesce("total_spent", F.lit(0).cast("decimal(38,2)")).alias("total_spent"),
        "first_order", "last_order",
        spend_band(F.coalesce("total_spent", F.lit(0))).alias("band"),
        F.size("failed").cast("int").alias("failed_checks"),
    )


def quality_by_month(star: Star, as_of: dt.date) -> DataFrame:
    """Fact defect counts per order month; undated lines in one row with NULL month."""
    month_key = F.when(F.col("date_sk") != NO_DATE_KEY, (F.col("date_sk") / 100).cast("int"))
    counts = _fact_rule_counts(star, as_of, [month_key.alias("ym")])
    year = (F.col("ym") / 100).cast("int")
    return counts.select(
        year.cast("smallint").alias("year"),
        (F.col("ym") % 100).cast("smallint").alias("month_number"),
        "lines",
        F.col("r15").alias("neg_qty"), F.col("r16").alias("zero_qty"), F.col("r17").alias("neg_price"),
        F.col("r18").alias("unknown_customer"), F.col("r19").alias("unknown_product"),
        F.col("r22").alias("price_mismatch"),
    ).orderBy(F.col("year").asc_nulls_last(), "month_number")
