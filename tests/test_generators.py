"""Defect injectors, the generator, category inference and streaming restarts, checked
against their laws on the shared tables."""

import datetime as dt
import math

from pyspark.sql import functions as F

from starlens import jobs
from starlens.operators import defects
from starlens.plans import learn, synth
from starlens.session import new_run_dir
from starlens.sources.readers import read_sources
from starlens.streaming import feed
from tests.oracle import sf_dir


def tolerance(rate, n):
    return 3 * math.sqrt(rate * (1 - rate) / n) + 0.002


def share(df, cond):
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(cond, 1).otherwise(0)).alias("k")).first()
    return row["k"] / row["n"], row["n"]


def test_inject_nulls_rate_and_determinism(spark):
    src = read_sources(spark, sf_dir())
    out = jobs.inject_nulls(spark, sf_dir())
    joined = src.customers.alias("a").join(out.alias("b"), "id")
    base = joined.where(F.col("a.country").isNotNull())
    rate, m = share(base, F.col("b.country").isNull())
    assert abs(rate - 0.10) <= tolerance(0.10, m)
    again = defects.inject_nulls(src.customers.repartition(7), "country", 0.10, seed=42)
    assert out.exceptAll(again).count() == 0 and again.exceptAll(out).count() == 0
    others = [c for c in src.customers.columns if c != "country"]
    assert src.customers.select(others).exceptAll(out.select(others)).count() == 0


def test_corrupt_emails_faults(spark):
    src = read_sources(spark, sf_dir())
    out = jobs.corrupt_emails(spark, sf_dir())
    joined = src.customers.alias("a").join(out.alias("b"), "id").where(F.col("a.email").contains("@"))
    rate, m = share(joined, F.col("a.email") != F.col("b.email"))
    assert abs(rate - 0.04) <= tolerance(0.04, m)


def test_inject_outliers_range(spark):
    out = jobs.inject_outliers(spark, sf_dir())
    src = read_sources(spark, sf_dir()).orders
    changed = src.alias("a").join(out.alias("b"), "id").where(~F.col("a.quantity").eqNullSafe(F.col("b.quantity")))
    assert changed.where(~F.col("b.quantity").between(10_000, 99_999)).count() == 0
    rate = changed.count() / src.count()
    assert rate <= 0.02 + tolerance(0.02, src.count())


def test_inject_duplicates_copies_earlier_unchanged_values(spark):
    src = read_sources(spark, sf_dir()).products
    out = jobs.inject_duplicate_values(spark, sf_dir())
    pairs = src.alias("a").join(out.alias("b"), "id")
    changed = pairs.where(~F.col("a.sku").eqNullSafe(F.col("b.sku"))).select("id", F.col("b.sku").alias("sku"))
    unchanged = pairs.where(F.col("a.sku").eqNullSafe(F.col("b.sku"))).select(F.col("id").alias("donor"),
                                                                            F.col("a.sku").alias("sku"))
    bad = changed.join(unchanged, "sku", "left").groupBy("id").agg(
        F.sum(F.when(F.col("donor") < F.col("id"), 1).otherwise(0)).alias("earlier")).where("earlier = 0")
    assert bad.count() == 0
    assert changed.count() / src.count() <= 0.05 + tolerance(0.05, src.count())


def test_range_date_orphan_and_drift_injectors(spark):
    d = sf_dir()
    src = read_sources(spark, d)
    n = src.products.count()
    out = jobs.inject_range_errors(spark, d)
    zero, _ = share(out, F.col("price") == 0)
    assert zero >= 0.05 - tolerance(0.05, n)
    dates = jobs.inject_date_errors(spark, d)
    future, nc = share(dates, F.col("birthdate") == F.lit(dt.date(2099, 12, 31)))
    assert future >= 0.02 - tolerance(0.02, nc)
    orphans = jobs.inject_orphan_keys(spark, d)
    largest = src.customers.agg(F.max("id")).first()[0]
    pairs = src.orders.alias("a").join(orphans.alias("b"), "id")
    rate, no = share(pairs, ~F.col("a.customer_id").eqNullSafe(F.col("b.customer_id")))
    assert abs(rate - 0.04) <= tolerance(0.04, no)
    assert pairs.where(~F.col("a.customer_id").eqNullSafe(F.col("b.customer_id"))
                       & (F.col("b.customer_id") <= largest)).count() == 0


def test_price_drift_row_by_row(spark):
    # Made-up prices, up to the largest that the column holds.
    prices = spark.range(20_000).select("id", F.when(F.col("id") % 50 == 0, F.lit(20_000_000)).otherwise(
        F.col("id") % 900 + 10).cast("decimal(10,2)").alias("unit_price"))
    drifted = defects.inject_price_drift(prices, "unit_price", 0.05, 0.05, seed=42)
    factors = [float(r[0]) for r in prices.withColumnRenamed("unit_price", "old").join(drifted, "id").where(
        "old <> unit_price").select(F.col("unit_price") / F.col("old")).collect()]
    flipped, raised = [f for f in factors if f < 0], [f for f in factors if f > 0]
    assert abs(len(flipped) / 20_000 - 0.05) < 0.01 and abs(len(raised) / 20_000 - 0.05) < 0.01
    assert -2.01 <= min(flipped) < -1.8 and -0.3 < max(flipped) <= -0.09
    assert 4.99 <= min(raised) < 5.5 and 18 < max(raised) <= 20.01


def test_generator_sizes_and_reproducibility(spark):
    a = synth.generate_dataset(spark, 300, 7, dt.date(2026, 4, 30))
    assert (a.customers.count(), a.products.count(), a.orders.count()) == (300, 100, 900)
    b = synth.generate_dataset(spark, 300, 7, dt.date(2026, 4, 30))
    assert a.orders.exceptAll(b.orders).count() == 0


def test_category_inference_holds_out_accuracy(spark):
    products = read_sources(spark, sf_dir("0.1")).products
    rows = learn.category_training_rows(products)
    fold = F.xxhash64(F.lit(17), F.col("id")) % 10
    train, test = rows.where(F.abs(fold) < 8), rows.where(F.abs(fold) >= 8)
    model, prior, unseen = learn.train_category_model(train)
    predicted = learn.predict_category(model, prior, unseen, test.select("id", "name"))
    scored = test.join(predicted, "id")
    accuracy, n = share(scored, F.col("label") == F.col("predicted_category"))
    assert n == test.count() and accuracy >= 0.75


def test_landing_survives_restart_and_replay(spark):
    run = new_run_dir(spark, "test-landing")
    stream = feed.feed_stream(spark, sf_dir(), "order_feed.parquet")
    first = feed.land_order_feed(spark, stream, f"{run}/table", f"{run}/checkpoint").count()
    again = feed.land_order_feed(spark, feed.feed_stream(spark, sf_dir(), "order_feed.parquet"),
                                 f"{run}/table", f"{run}/checkpoint").count()
    fresh_checkpoint = feed.land_order_feed(spark, feed.feed_stream(spark, sf_dir(), "order_feed.parquet"),
                                            f"{run}/table", f"{run}/checkpoint2")
    distinct = read_sources(spark, sf_dir()).orders.sparkSession.read.parquet(
        f"{sf_dir()}/order_feed.parquet").select("feed_seq").distinct().count()
    assert first == again == fresh_checkpoint.count() == distinct
    assert fresh_checkpoint.select("feed_seq").distinct().count() == distinct


def test_generated_defect_rates_match_the_documented_ones(spark):
    as_of = dt.date(2026, 4, 30)
    src = synth.generate_dataset(spark, 6000, 11, as_of)
    c, p, o = src.customers, src.products, src.orders

    def near(df, cond, rate, slack=0.0):
        got, n = share(df, cond)
        assert abs(got - rate) <= tolerance(rate, n) + slack, (str(cond), got, rate)

    near(c, F.col("email").isNull(), 0.08)
    near(c, F.col("first_name").isNull(), 0.03)
    near(c, F.col("phone").isNull(), 0.02)
    near(c, F.col("birthdate") == F.lit(dt.date(2099, 12, 31)), 0.02)
    near(c, F.year("birthdate").between(1880, 1889), 0.02)
    near(c, F.col("signup_date") > F.lit(as_of), 0.02)
    near(p, F.col("sku").isNull(), 0.05)
    near(p, F.col("stock") < 0, 0.05)
    near(p, F.col("price") == 0, 0.05, slack=0.01)
    near(p, F.col("price") >= 50_000, 0.02, slack=0.005)
    near(o, F.col("quantity") == 0, 0.05, slack=0.005)
    near(o, F.col("quantity").between(10_000, 99_999), 0.02)
    near(o, F.col("product_id").isNull(), 0.04)
    near(o, F.col("ordered_at").isNull(), 0.03)
    largest = c.agg(F.max("id")).first()[0]
    near(o, F.col("customer_id") > largest, 0.04, slack=0.005)
    repeated = c.where(F.col("email").isNotNull()).groupBy("email").count().where("count > 1").count()
    assert repeated > 0


def changed_values(spark, inject, values):
    """The old and new value of all rows that an injector changes among made-up ``values``."""
    rows = spark.range(20_000).select("id", values.alias("value"))
    return [(r["old"], r["value"]) for r in rows.withColumnRenamed("value", "old").join(inject(rows), "id")
            .where("old <> value").select("old", "value").collect()]


def test_outliers_range_and_date_errors_row_by_row(spark):
    def close(found, rate):
        return abs(len(found) / 20_000 - rate) < 0.01

    outliers = [new for _, new in changed_values(
        spark, lambda rows: defects.inject_outliers(rows, "value", 0.1, 10_000, 99_999), F.lit(3))]
    assert close(outliers, 0.1) and 10_000 <= min(outliers) < 12_000 and 97_000 < max(outliers) <= 99_999

    prices = [float(new) for _, new in changed_values(
        spark, lambda rows: defects.inject_range_errors(rows, "value", 0.05, 0.1, (-100.0, -0.01), step=0.01),
        F.lit(5).cast("decimal(10,2)"))]
    negative = [price for price in prices if price < 0]
    assert close(negative, 0.1) and close([price for price in prices if price == 0], 0.05)
    assert len(prices) - len(negative) == prices.count(0) and -100 <= min(negative) < -97 and -3 < max(negative) <= -0.01

    dates = [new for _, new in changed_values(
        spark, lambda rows: defects.inject_date_errors(rows, "value", 0.05, 0.1), F.lit(dt.date(1980, 1, 1)))]
    past = [day for day in dates if day.year < 1980]
    assert close(past, 0.1) and close([day for day in dates if day == dt.date(2099, 12, 31)], 0.05)
    assert len(dates) - len(past) == dates.count(dt.date(2099, 12, 31))
    assert dt.date(1880, 1, 1) <= min(past) and max(past) <= dt.date(1889, 12, 31)


def test_padded_audit_differs_in_calendar_names_only(spark):
    padded, clean = ({r["rule_order"]: r["affected"] for r in job(spark, sf_dir("0.001")).collect()}
                     for job in (jobs.run_audit_padded, jobs.run_audit))
    days = [dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(4383)]
    assert days[-1] == dt.date(2031, 12, 31)
    # Names are padded to nine characters: only Wednesday and September fill them.
    assert padded == clean | {23: sum(day.weekday() != 2 for day in days), 24: sum(day.month != 9 for day in days)}
