"""The 24 checks kept current day by day, without auditing unchanged rows again.

A trend is three stored tables that only ever grow:

- ``findings`` (``rule_order``, ``day``, ``delta``): by how much a check's count changes on a
  day. Some changes are known in advance: a line dated 10 May is in the future until 9 May, so
  it is entered with +1 today and -1 on 10 May. A count is the sum of all entries up to its day.
- ``holders`` (``email``, ``n``): how many customers hold an address.
- ``orphans`` (``customer_id``, ``n``): lines of customers that do not exist.

Changed rows take their old image out of these tables and put the new one in. All entries are
sums, so changes can be added in one batch or in many with the same result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.operators.frames import union_all
from starlens.operators.keys import join_dimension
from starlens.plans.audit import CUSTOMER_RULES, FACT_RULES, FINDING_COLUMNS, RULES, Rule, run_audit
from starlens.plans.feeds import DELETE
from starlens.plans.star import NO_DATE_KEY, UNKNOWN_KEY, Star
from starlens.functions.columns import date_key
from starlens.sources.readers import Sources
from starlens.sources.schemas import CUSTOMER_ATTRIBUTES, ORDER_ATTRIBUTES
from starlens.sources.tables import stage

REPEATED_EMAILS, UNKNOWN_CUSTOMER = 3, 18
# Checks that a row stops failing by itself, and the column holding the day on which it does.
EXPIRING = {4: "birthdate", 6: "signup_date", UNKNOWN_CUSTOMER: "known_from", 21: "order_day"}
ALWAYS, NEVER = dt.date(1000, 1, 1), dt.date(9999, 12, 31)


def _add(entries: DataFrame, root: str, name: str) -> None:
    entries.write.mode("append").parquet(f"{root}/{name}")


def start_trend(root: str, star: Star, src: Sources, day: dt.date) -> None:
    """Store the full audit of ``day`` and what later days need to go on from it."""
    known = star.dim_customer.where(F.col("customer_sk") != UNKNOWN_KEY)
    counts = run_audit(star, day).select("rule_order", F.lit(day).alias("day"), F.col("affected").alias("delta"))
    ordered = F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd")
    dated = [(4, known, F.col("birthdate")), (6, known, F.col("signup_date")),
             (21, star.fact_orders.where(F.col("date_sk") != NO_DATE_KEY), ordered)]
    ends = [rows.groupBy(until.alias("day")).count().where(F.col("day") > F.lit(day))
            .select(F.lit(rule).alias("rule_order"), "day", (-F.col("count")).alias("delta"))
            for rule, rows, until in dated]
    _add(union_all([counts, *ends]), root, "findings")
    _add(known.where("email IS NOT NULL").groupBy("email").agg(F.count(F.lit(1)).alias("n")), root, "holders")
    lines = src.orders.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    _add(lines.join(src.customers, lines["customer_id"] == src.customers["id"], "left_anti"), root, "orphans")


def signed_images(before: DataFrame, changes: DataFrame, key: str, seq: str, day: Column, gone: Column,
                  columns: Sequence[str]) -> DataFrame:
    """What changes take out of a table and put into it: ``key``, ``day``, ``sign`` and ``columns``.

    A row changes at most once a day, to the image with the largest ``seq`` so far; a change
    that arrives after a later one has no effect. ``before`` is the table without the changes.
    """
    image = F.struct(gone.alias("gone"), *columns)
    daily = changes.groupBy(key, day.alias("day")).agg(F.max(seq).alias("seq"), F.max_by(image, F.col(seq)).alias("image"))
    in_time = Window.partitionBy(key).orderBy("day")
    earlier = F.max("seq").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    effective = (daily.withColumn("earlier", earlier).where("earlier IS NULL OR seq > earlier")
                 .select(key, "day", "image"))
    stored = before.join(changes.select(key).distinct(), key, "left_semi").select(
        key, F.lit(None).cast("date").alias("day"), F.struct(F.lit(False).alias("gone"), *columns).alias("image"))
    states = stored.unionByName(effective).withColumn("old", F.lag("image").over(in_time))
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("image").alias("row")),
                    F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))
    return (states.where("day IS NOT NULL").select(key, "day", F.inline(sides))
            .where("row IS NOT NULL AND NOT row.gone").select(key, "day", "sign", *[f"row.{c}" for c in columns]))


def rule_entries(images: DataFrame, rules: Sequence[Rule], expiring: Mapping[int, str] = EXPIRING) -> DataFrame:
    """``findings`` entries of signed rows: one when a row begins to fail a check, and one on
    the day from which it no longer does."""
    def entry(rule: Rule, fails: Column, day: str, sign: Column) -> Column:
        return F.when(fails, F.struct(F.lit(rule.order).alias("rule_order"), F.col(day).alias("day"),
                                      sign.cast("long").alias("delta")))

    entries = []
    for rule in rules:
        if rule.order in expiring:
            until = expiring[rule.order]
            fails = F.col(until) > F.col("day")
            entries += [entry(rule, fails, "day", F.col("sign")), entry(rule, fails, until, -F.col("sign"))]
        elif rule.predicate:
            entries.append(entry(rule, rule.predicate(ALWAYS), "day", F.col("sign")))
    return (images.select(F.inline(F.array_compact(F.array(*entries))))
            .groupBy("rule_order", "day").agg(F.sum("delta").alias("delta")))


def _email_changes(images: DataFrame) -> DataFrame:
    return (images.where("email IS NOT NULL").groupBy("email", "day").agg(F.sum("sign").alias("n"))
            .where("n != 0"))


def repeated_entries(changes: DataFrame, holders: DataFrame) -> DataFrame:
    """``findings`` entries for addresses that come to be, or cease to be, held more than once."""
    touched = holders.join(changes.select("email").distinct(), "email", "left_semi")
    steps = touched.groupBy("email").agg(F.sum("n").alias("n")).withColumn("day", F.lit(None).cast("date"))
    in_time = Window.partitionBy("email").orderBy("day")
    total = F.sum("n").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    states = steps.unionByName(changes).withColumn("total", total)
    delta = (F.col("total") > 1).cast("long") - (F.col("total") - F.col("n") > 1).cast("long")
    return (states.where("day IS NOT NULL").groupBy("day").agg(F.sum(delta).alias("delta"))
            .select(F.lit(REPEATED_EMAILS).alias("rule_order"), "day", "delta"))


def add_changes(spark: SparkSession, root: str, before: Sources, order_changes: DataFrame,
                customer_changes: DataFrame) -> None:
    """Bring the trend under ``root`` up to date with changes of one or more days.

    ``before`` holds the tables as the trend knows them. Only changed rows, and the stored
    numbers of the addresses and customers they name, are looked at.
    """
    customers = stage(signed_images(before.customers, customer_changes, "id", "change_seq", F.to_date("changed_at"),
                                    F.lit(False), CUSTOMER_ATTRIBUTES), "changed-customers")
    emails = _email_changes(customers)
    arrivals = customer_changes.groupBy("id").agg(F.min(F.to_date("changed_at")).alias("known_from"))
    arrivals = arrivals.join(before.customers, "id", "left_anti")

    # Stored first: the lookups read changed lines several times, and finding them reads the whole table.
    images = stage(signed_images(before.orders, order_changes, "id", "feed_seq", F.to_date("arrived_at"),
                                 F.col("op") == DELETE, ORDER_ATTRIBUTES), "changed-lines")
    known = before.customers.select("id", F.lit(ALWAYS).alias("known_from")).unionByName(arrivals)
    products = before.products.select("id", F.lit(1).alias("product_sk"), F.col("price").alias("list_price"))
    lines = join_dimension(images, known, "customer_id", "id", ["known_from"], salt_by=["id"], keys_from=images)
    lines = join_dimension(lines, products, "product_id", "id", ["product_sk", "list_price"], salt_by=["id"], keys_from=images)
    lines = stage(lines.withColumns({
        "known_from": F.coalesce("known_from", F.lit(NEVER)), "product_sk": F.coalesce("product_sk", F.lit(UNKNOWN_KEY)),
        "order_day": F.to_date("ordered_at"), "date_sk": date_key("ordered_at")}), "judged-lines")

    stored = {name: spark.read.parquet(f"{root}/{name}") for name in ("holders", "orphans")}
    found = stored["orphans"].join(arrivals, stored["orphans"]["customer_id"] == arrivals["id"]).groupBy("known_from").agg(
        (-F.sum("n")).alias("delta")).select(F.lit(UNKNOWN_CUSTOMER).alias("rule_order"), F.col("known_from").alias("day"), "delta")
    entries = union_all([rule_entries(customers, CUSTOMER_RULES), repeated_entries(emails, stored["holders"]),
                         rule_entries(lines, FACT_RULES), found]).checkpoint()
    _add(emails.groupBy("email").agg(F.sum("n").alias("n")), root, "holders")
    _add(lines.where((F.col("known_from") == F.lit(NEVER)) & F.col("customer_id").isNotNull())
         .groupBy("customer_id").agg(F.sum("sign").alias("n")), root, "orphans")
    _add(entries, root, "findings")


def read_trend(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Every check's count on every day from ``first`` to ``last``, and its change since the day before."""
    entries = spark.read.parquet(f"{root}/findings").where(F.col("day") <= F.lit(last))
    before = F.date_sub(F.lit(first), 1)
    daily = entries.groupBy("rule_order", F.greatest("day", before).alias("day")).agg(F.sum("delta").alias("delta"))
    rules = spark.createDataFrame([(r.order, r.table, r.label, r.severity) for r in RULES],
                                  "rule_order int, table_name string, check_name string, severity string")
    days = rules.withColumn("day", F.explode(F.sequence(before, F.lit(last))))
    so_far = Window.partitionBy("rule_order").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.coalesce("delta", F.lit(0).cast("long"))
    counted = days.join(daily, ["rule_order", "day"], "left").withColumn("change", change)
    return (counted.withColumn("affected", F.sum("change").over(so_far)).where(F.col("day") >= F.lit(first))
            .select("day", *FINDING_COLUMNS, "change").orderBy("day", "rule_order"))
