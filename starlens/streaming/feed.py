"""Structured Streaming over the order feed.

Each job reads the feed as a file stream, processes what is there and stops, so a scheduler
can repeat it; progress is kept in a checkpoint folder. What a micro-batch writes, a replay
after a stop replaces, so nothing is lost or counted twice, however late or mixed the changes
arrive.

- ``land_order_feed`` keeps each change once in a landing table.
- ``stream_daily_revenue`` keeps daily totals of newly placed lines (late ones apart).
- ``stream_feed_quality`` keeps daily data-quality counts of incoming changes.
- ``stream_order_feed_to_fact`` keeps a stored fact current with upserts and deletes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions.columns import count_if
from starlens.plans.feeds import latest_changes
from starlens.plans.star import fact_row
from starlens.sources import layers
from starlens.sources.schemas import ORDER_ATTRIBUTES, ORDER_FEED

LATE_AFTER = "7 days"


def feed_stream(spark: SparkSession, folder: str, table: str = "order_feed.parquet",
                schema: T.StructType = ORDER_FEED, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed ``table`` of ``folder``, a file or a folder of files, as a stream of changes."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern the name matches a single file too, which a stream does not take by its path.
    return reader.parquet(f"{folder}/{{{table}}}")


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, str], None]) -> None:
    """Hand every available micro-batch to ``handle`` with a name that only its replays share."""
    owner = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer.foreachBatch(lambda batch, number: handle(batch, f"b{owner}-{number}")).start().awaitTermination()


def _land(spark: SparkSession, batch: DataFrame, name: str, landing: str) -> DataFrame:
    """Store the changes of a micro-batch that no other one brought, and return them.

    Only stored changes in the batch's ``feed_seq`` range are compared, so Parquet
    statistics skip the other files.
    """
    batch = batch.dropDuplicates(["feed_seq"]).persist()
    try:
        low, high = batch.agg(F.min("feed_seq"), F.max("feed_seq")).first()
        fresh = batch
        if low is not None and table_exists(spark, landing):
            others = spark.read.parquet(landing).where((F.col("batch") != name) & F.col("feed_seq").between(low, high))
            fresh = batch.join(others.select("feed_seq"), "feed_seq", "left_anti").select(*batch.columns)
        fresh.write.mode("overwrite").parquet(f"{landing}/batch={name}")
    finally:
        batch.unpersist()
    return spark.read.schema(batch.schema).parquet(f"{landing}/batch={name}")


def land_order_feed(spark: SparkSession, stream: DataFrame, landing: str, checkpoint: str) -> DataFrame:
    """Keep every change once in the Parquet table at ``landing``."""
    _run(stream, checkpoint, lambda batch, name: _land(spark, batch, name, landing))
    if not table_exists(spark, landing):
        return spark.createDataFrame([], stream.schema)
    return spark.read.parquet(landing).select(*stream.columns)


def _stream_totals(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, day: str,
                   totals: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Sum per ``day`` what ``totals`` finds in the new changes of each micro-batch."""
    def add(batch: DataFrame, name: str) -> None:
        fresh = _land(spark, batch, name, f"{out}/changes")
        totals(fresh).write.mode("overwrite").parquet(f"{out}/totals/batch={name}")

    _run(stream, checkpoint, add)
    empty = totals(spark.createDataFrame([], stream.schema))
    found = spark.read.schema(empty.schema).parquet(f"{out}/totals") if table_exists(spark, f"{out}/totals") else empty
    return found.groupBy(day).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in empty.schema if f.name != day])


def daily_revenue(changes: DataFrame) -> DataFrame:
    """Per order day: on-time new lines, their positive revenue and late new lines."""
    inserts = changes.where((F.col("op") == "insert") & F.col("ordered_at").isNotNull())
    late = F.col("arrived_at") > F.col("ordered_at") + F.expr(f"INTERVAL {LATE_AFTER}")
    amount = F.col("quantity") * F.col("unit_price")
    on_time_positive = F.when(~late & (amount > 0), amount)
    return inserts.groupBy(F.to_date("ordered_at").alias("order_date")).agg(
        count_if(~late).alias("lines"),
        F.coalesce(F.sum(on_time_positive), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        count_if(late).alias("late_lines"))


def stream_daily_revenue(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep daily totals of new lines current under ``out``."""
    return _stream_totals(spark, stream, out, checkpoint, "order_date", daily_revenue)


def feed_quality(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Per arrival day: inserts and updates, and those breaking each quality rule.

    Changes are counted per day and customer before they meet the customers, so a customer
    with very many changes is one row a day there.
    """
    counted = changes.where(F.col("op").isin("insert", "update")).groupBy(
        F.to_date("arrived_at").alias("arrival_date"), "customer_id").agg(
        F.count(F.lit(1)).alias("changes"),
        count_if(F.col("quantity") < 0).alias("neg_qty"),
        count_if(F.col("quantity") == 0).alias("zero_qty"),
        count_if(F.col("unit_price") < 0).alias("neg_price"),
        count_if(F.col("ordered_at").isNull()).alias("no_date"),
        count_if(F.col("ordered_at") > F.col("arrived_at")).alias("future_date"))
    known = customers.select(F.col("id").alias("known_id"))
    joined = counted.join(known, F.col("customer_id") == F.col("known_id"), "left").withColumn(
        "unknown_customer", F.when(F.col("known_id").isNull(), F.col("changes")).otherwise(0))
    return joined.groupBy("arrival_date").agg(*[F.sum(name).cast("long").alias(name) for name in (
        "changes", "neg_qty", "zero_qty", "neg_price", "unknown_customer", "no_date", "future_date")])


def stream_feed_quality(spark: SparkSession, stream: DataFrame, customers: DataFrame, out: str,
                        checkpoint: str) -> DataFrame:
    """Keep daily quality counts of incoming changes current under ``out``."""
    return _stream_totals(spark, stream, out, checkpoint, "arrival_date",
                          lambda changes: feed_quality(changes, customers))


def changed_facts(changes: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The fact rows that the last change of each line in ``changes`` leaves."""
    latest = latest_changes(changes, "id", "feed_seq", ["op", *ORDER_ATTRIBUTES])
    return fact_row(latest, dim_customer, dim_product).withColumn("deleted", F.col("op") == "delete")


def stream_order_feed_to_fact(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                              initial: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Keep the fact under ``root`` current from the feed.

    The first run stores ``initial``, without the numbers of ``order_sk``. A micro-batch only stores the rows it changed, with the
    sequence of their change, so a replay or a late change never undoes a newer one.
    """
    if not layers.table_exists(spark, root):
        layers.create_table(initial.drop("order_sk"), root)
    _run(stream, checkpoint, lambda batch, name: layers.store_changes(
        changed_facts(batch, dim_customer, dim_product), root, "order_id", "feed_seq", "deleted"))
    return layers.read_table(spark, root, "order_id")
