"""Learning from the retail tables: duplicate-customer clusters, category inference,
order-line anomaly scores and a monthly revenue forecast.

All of them are Spark aggregations and joins: model parameters are counts grouped by
key, and only per-category constants (eight categories) ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import digit_count, strip_ws
from starlens.operators.clusters import connected_components, star_links
from starlens.operators.keys import join_dimension
from starlens.plans.star import NO_DATE_KEY, UNKNOWN_KEY, Star
from starlens.plans.synth import CATEGORIES
from starlens.sources.tables import stage

MIN_PHONE_DIGITS = 8


# Duplicate customers ----------------------------------------------------------------------

def customer_link_keys() -> list[Column]:
    """Emails trimmed and lower-cased (non-empty), and phones reduced to their digits
    when at least eight remain."""
    email = F.lower(strip_ws("email"))
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    return [F.when(email != "", email),
            F.when(digit_count("phone") >= MIN_PHONE_DIGITS, digits)]


def customer_duplicate_clusters(customers: DataFrame) -> DataFrame:
    """Customers linked through a shared email or phone, transitively: one row per
    customer in a cluster of two or more, with the cluster's smallest id and size."""
    edges = star_links(customers, "id", customer_link_keys())
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    sized = join_dimension(components, sizes, "component", "component", ["cluster_size"], salt_by=["vertex"])
    return sized.select(F.col("vertex").alias("id"), F.col("component").alias("cluster_id"), "cluster_size")


# Category inference ----------------------------------------------------------------------

def canonical_category(c: str | Column) -> Column:
    """The canonical category name when the value is one after trimming and ignoring case."""
    key = F.lower(strip_ws(c))
    mapping = F.create_map(*[x for name in CATEGORIES for x in (F.lit(name.lower()), F.lit(name))])
    return mapping[key]


def name_tokens(name: str | Column) -> Column:
    """Distinct lower-case word tokens (letters and digits) of a product name."""
    col = F.col(name) if isinstance(name, str) else name
    words = F.split(F.lower(col), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def train_category_model(labelled: DataFrame, smoothing: float = 1.0) -> tuple[DataFrame, dict, dict]:
    """Multinomial naive Bayes over name tokens, from rows ``(id, name, label)``.

    Returns the per-token model ``(token, logp map label -> log P(token | label))`` and
    two small per-label dictionaries: the log prior and the log probability of a token
    never seen with the label.
    """
    tokens = labelled.select("label", F.explode(name_tokens("name")).alias("token"))
    per_pair = tokens.groupBy("token", "label").agg(F.count(F.lit(1)).alias("n"))
    per_label = {r["label"]: r["n"] for r in tokens.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    docs = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    vocab = per_pair.select("token").distinct().count()
    total_docs = sum(docs.values()) or 1
    prior = {c: math.log(docs.get(c, 0) + smoothing) - math.log(total_docs + smoothing * len(CATEGORIES))
             for c in CATEGORIES}
    unseen = {c: math.log(smoothing) - math.log(per_label.get(c, 0) + smoothing * max(vocab, 1)) for c in CATEGORIES}
    sizes = {c: float(per_label.get(c, 0) + smoothing * max(vocab, 1)) for c in CATEGORIES}
    denom = F.create_map(*[x for c in CATEGORIES for x in (F.lit(c), F.lit(sizes[c]))])
    logp = F.log(F.col("n") + smoothing) - F.log(denom[F.col("label")])
    model = per_pair.groupBy("token").agg(F.map_from_entries(F.collect_list(F.struct("label", logp))).alias("logp"))
    return model, prior, unseen


def predict_category(model: DataFrame, prior: dict, unseen: dict, rows: DataFrame) -> DataFrame:
    """``(id, predicted_category)`` for rows ``(id, name)``: the label of highest
    posterior. Token rows are joined to the model with hot-token salting."""
    labels = F.array(*[F.lit(c) for c in CATEGORIES])
    prior_map = F.create_map(*[x for c in CATEGORIES for x in (F.lit(c), F.lit(prior[c]))])
    unseen_map = F.create_map(*[x for c in CATEGORIES for x in (F.lit(c), F.lit(unseen[c]))])
    tokens = rows.select("id", F.explode(name_tokens("name")).alias("token"))
    matched = join_dimension(tokens, model, "token", "token", ["logp"], salt_by=["id", "token"])
    per_label = matched.select("id", F.explode(labels).alias("label"), "logp")
    per_label = per_label.withColumn("lp", F.coalesce(F.col("logp")[F.col("label")], unseen_map[F.col("label")]))
    sums = per_label.groupBy("id", "label").agg(F.sum("lp").alias("lp"))
    grid = rows.select("id", F.explode(labels).alias("label"))
    scored = grid.join(sums, ["id", "label"], "left").withColumn(
        "score", prior_map[F.col("label")] + F.coalesce(F.col("lp"), F.lit(0.0)))
    best = scored.groupBy("id").agg(F.max_by("label", F.struct("score", F.col("label"))).alias("predicted_category"))
    return best


def category_training_rows(products: DataFrame) -> DataFrame:
    return (products.where(F.col("name").isNotNull())
            .select("id", "name", canonical_category("category").alias("label"))
            .where(F.col("label").isNotNull()))


def infer_missing_category(products: DataFrame) -> DataFrame:
    """Predicted category of every product with a name whose category is NULL or blank,
    from a model trained on the products whose category is one of the eight."""
    model, prior, unseen = train_category_model(category_training_rows(products))
    blank = F.col("category").isNull() | (strip_ws("category") == "")
    missing = products.where(blank & F.col("name").isNotNull()).select("id", "name")
    return predict_category(model, prior, unseen, missing)


# Order-line anomaly scores ----------------------------------------------------------------

def _robust_scale(df: DataFrame, x: str) -> tuple[float, float]:
    """Median and interquartile range of a column, from a mergeable quantile sketch."""
    q = df.agg(F.percentile_approx(F.col(x), [0.25, 0.5, 0.75], 10_000).alias("q")).first()["q"]
    if not q or q[1] is None:
        return 0.0, 1.0
    return float(q[1]), max(float(q[2]) - float(q[0]), 1e-9)


def order_anomaly_scores(star: Star, as_of: dt.date) -> DataFrame:
    """Unsupervised anomaly score per fact line, from four components in [0, 1]:

    - quantity: distance of log(1 + |quantity|) from its median in IQR units, plus
      zero or negative quantities;
    - price: how far the unit price is from the product's list price (log ratio),
      with sign flips and unknown products scored high;
    - customer: Unknown customers, and customers placing a very large share of lines;
    - timing: lines with no date or dated after ``as_of``.

    ``anomaly_score`` is their mean. Scales come from approximate quantiles, so each
    component costs one sketch pass and the lines are never sorted. The lines are stored
    once with their keys, so that no pass looks the keys up again.
    """
    fact = stage(star.fact_orders.select("order_id", "customer_sk", "product_sk", "date_sk", "quantity", "unit_price"),
                 "anomaly-lines")
    prices = stage(star.dim_product.select("product_sk", "list_price"), "anomaly-prices")
    per_customer = stage(fact.groupBy("customer_sk").agg(F.count(F.lit(1)).alias("__lines")), "anomaly-customers")
    ratio = F.col("unit_price").cast("double") / F.col("list_price").cast("double")
    lines = (join_dimension(fact, prices, "product_sk", "product_sk", ["list_price"], salt_by=["order_id"])
             .withColumn("__lq", F.log1p(F.abs(F.col("quantity").cast("double"))))
             .withColumn("__lr", F.when(F.col("list_price") > 0, F.log(F.abs(ratio) + F.lit(1e-9)))))
    q_med, q_iqr = _robust_scale(fact.select(F.log1p(F.abs(F.col("quantity").cast("double"))).alias("__lq")), "__lq")
    r_med, r_iqr = _robust_scale(lines.where(F.col("__lr").isNotNull()), "__lr")
    lines = join_dimension(lines, per_customer, "customer_sk", "customer_sk", ["__lines"], salt_by=["order_id"], keys_from=fact)
    c_med, c_iqr = _robust_scale(per_customer.where(F.col("customer_sk") != UNKNOWN_KEY)
                                 .withColumn("__ll", F.log1p(F.col("__lines").cast("double"))), "__ll")

    def squash(z: Column) -> Column:
        return F.lit(1.0) - F.exp(-F.abs(z) / F.lit(3.0))

    quantity = F.when(F.col("quantity").isNull(), F.lit(0.0)).when(F.col("quantity") <= 0, F.lit(1.0)) \
        .otherwise(squash((F.col("__lq") - F.lit(q_med)) / F.lit(q_iqr)))
    price = (F.when(F.col("unit_price").isNull(), F.lit(0.0))
             .when(F.col("unit_price") < 0, F.lit(1.0))
             .when(F.col("product_sk") == UNKNOWN_KEY, F.lit(1.0))
             .when(F.col("__lr").isNull(), F.lit(0.5))
             .otherwise(squash((F.col("__lr") - F.lit(r_med)) / F.lit(r_iqr))))
    customer = F.when(F.col("customer_sk") == UNKNOWN_KEY, F.lit(1.0)).otherwise(
        squash(F.greatest(F.log1p(F.col("__lines").cast("double")) - F.lit(c_med), F.lit(0.0)) / F.lit(c_iqr)))
    as_of_key = as_of.year * 10000 + as_of.month * 100 + as_of.day
    undated_or_future = (F.col("date_sk") == NO_DATE_KEY) | (F.col("date_sk") > as_of_key)
    timing = F.when(undated_or_future, F.lit(1.0)).otherwise(F.lit(0.0))
    scored = lines.select("order_id", quantity.alias("quantity_score"), price.alias("price_score"),
                          customer.alias("customer_score"), timing.alias("timing_score"))
    total = (F.col("quantity_score") + F.col("price_score") + F.col("customer_score") + F.col("timing_score")) / 4
    return scored.withColumn("anomaly_score", total)


# Revenue forecast --------------------------------------------------------------------------

def _month_index(date_sk: Column) -> Column:
    return (date_sk / 10000).cast("int") * 12 + ((date_sk / 100).cast("int") % 100) - 1


def revenue_forecast(star: Star, as_of: dt.date, history_months: int = 24, horizon: int = 6) -> DataFrame:
    """Monthly positive revenue per category for the ``horizon`` months after ``as_of``.

    Categories are the canonical names (raw values trimmed and case-folded), other or
    missing values fall under Uncategorised. Per category a least-squares line is fitted
    to the last ``history_months`` complete and current months (empty months count as
    zero) from five grouped sums; the forecast is that line, never below zero.
    """
    end = as_of.year * 12 + as_of.month - 1
    start = end - history_months + 1
    label = F.coalesce(canonical_category("category"), F.lit("Uncategorised"))
    cats = star.dim_product.where(F.col("product_sk") != UNKNOWN_KEY).select("product_sk", label.alias("category"))
    lines = (star.fact_orders.where((F.col("line_total") > 0) & (F.col("date_sk") != NO_DATE_KEY))
             .withColumn("t", _month_index(F.col("date_sk")))
             .where(F.col("t").between(start, end)))
    per_product = lines.groupBy("product_sk", "t").agg(F.sum("line_total").alias("y"))
    monthly = (join_dimension(per_product, cats, "product_sk", "product_sk", ["category"])
               .where(F.col("category").isNotNull())
               .groupBy("category", "t").agg(F.sum("y").cast("double").alias("y")))
    names = F.array(*[F.lit(c) for c in [*CATEGORIES, "Uncategorised"]])
    grid = monthly.sparkSession.range(start, end + 1).select(F.col("id").cast("int").alias("t")) \
        .select("t", F.explode(names).alias("category"))
    filled = grid.join(monthly, ["category", "t"], "left").withColumn("y", F.coalesce("y", F.lit(0.0)))
    x = F.col("t") - F.lit(start)
    fit = filled.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(F.col("y")).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * F.col("y")).alias("sxy"))
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.col("n") * F.col("sxx") - F.col("sx") ** 2)
    fit = fit.withColumn("slope", F.coalesce(slope, F.lit(0.0)))
    fit = fit.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = fit.select("category", "slope", "intercept",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    t = F.lit(end) + F.col("h")
    value = F.greatest(F.col("intercept") + F.col("slope") * (t - F.lit(start)), F.lit(0.0))
    return ahead.select(
        "category",
        (t / 12).cast("int").cast("smallint").alias("year"),
        (t % 12 + 1).cast("smallint").alias("month_number"),
        value.cast("decimal(38,2)").alias("forecast_revenue"),
    ).orderBy("category", "year", "month_number")
