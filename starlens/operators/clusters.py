"""Connected components of a link graph, for grouping records that share identifiers.

Records sharing a key value are linked to the smallest record id holding that value (a
star per value, never all pairs), and components are found by iterative minimum-label
propagation with pointer jumping. Each round is a pair of joins and grouped minimums;
lookups of a vertex's label use the skew-aware join, so a vertex with a huge degree
(one address shared by a third of all records) is spread over many tasks. Every round
is checkpointed to cut lineage, so a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.operators.keys import join_dimension
from starlens.session import work_root


def star_links(records: DataFrame, id_col: str, keys: Sequence[Column]) -> DataFrame:
    """Edges ``(src, dst)`` linking each record to the smallest id sharing a key value.

    ``keys`` are link-key expressions; a NULL key links nothing. Values held by one
    record only produce no edge.
    """
    tagged = None
    for i, key in enumerate(keys):
        part = records.select(F.col(id_col).alias("__id"), F.concat(F.lit(f"{i}:"), key).alias("__key"))
        tagged = part if tagged is None else tagged.unionByName(part)
    tagged = tagged.where(F.col("__key").isNotNull())
    roots = (tagged.groupBy("__key").agg(F.min("__id").alias("__root"), F.count(F.lit(1)).alias("__n"))
             .where(F.col("__n") > 1).select("__key", "__root"))
    linked = join_dimension(tagged, roots, "__key", "__key", ["__root"], salt_by=["__id"])
    return (linked.where(F.col("__root").isNotNull() & (F.col("__id") != F.col("__root")))
            .select(F.col("__id").alias("src"), F.col("__root").alias("dst")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges``; the component is the
    smallest vertex id reachable from it."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    work_root(edges.sparkSession)
    both = both.distinct().checkpoint()
    labels = both.groupBy("src").agg(F.least(F.min("dst"), F.min("src")).alias("label")) \
        .withColumnRenamed("src", "vertex").checkpoint()
    vertices = labels.count()
    while True:
        # Propagate: each vertex takes the smallest label among its neighbours.
        offered = join_dimension(both, labels, "src", "vertex", {"label": "__offer"}, dim_rows=vertices,
                                 salt_by=["src", "dst"])
        best = offered.groupBy("dst").agg(F.min("__offer").alias("__best"))
        merged = labels.join(best, labels["vertex"] == best["dst"], "left").select(
            "vertex", F.least(F.col("label"), F.coalesce(F.col("__best"), F.col("label"))).alias("label"))
        # Jump: a vertex takes its label's label, halving chains each round.
        jumped = join_dimension(merged, merged.select(F.col("vertex").alias("__v"), F.col("label").alias("__l")),
                                "label", "__v", ["__l"], dim_rows=vertices, salt_by=["vertex"])
        jump = F.least(F.col("label"), F.coalesce(F.col("__l"), F.col("label")))
        fresh = jumped.select("vertex", jump.alias("label"))
        fresh = fresh.checkpoint()
        changed = (fresh.join(labels.withColumnRenamed("label", "__old"), "vertex")
                   .where(F.col("label") != F.col("__old")).limit(1).count())
        labels = fresh
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
