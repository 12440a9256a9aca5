"""Quality scores, mixing of sources and placement on shards."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from starlens.llm import mixing, quality, sharding
from tests.llm.rows import DOCS, table, words


def level_by_resharing(sizes, weights, budget, most):
    """Targets found by cutting and resharing until none is above its limit."""
    total, open_, target = budget * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        share = total / sum(weights[i] for i in open_)
        above = {i for i in open_ if share * weights[i] > most * sizes[i]}
        for i in above or open_:
            target[i] = most * sizes[i] if above else share * weights[i]
        if not above:
            break
        total -= sum(target[i] for i in above)
        open_ -= above
    return target


def test_mix_meets_its_targets(spark):
    draw = random.Random(4)
    texts = [" ".join(words(i, draw.choice([0, 1, 5, 40, 200]))) for i in range(600)] + [None]
    docs = table(spark, texts)
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r.taken for r in rows) == sorted(r.taken for r in mixing.mix_sources(docs.repartition(5)).collect())
    source = {r.doc_id: r.source for r in docs.collect()}
    found, taken = collections.Counter(), collections.Counter()
    for row in rows:
        assert row.size == len((texts[row.doc_id] or "").split())
        assert row.taken in (0, row.size, 2 * row.size)
        found[source[row.doc_id]] += row.size
        taken[source[row.doc_id]] += row.taken
    names = sorted(found, key=lambda name: (name is None, name))
    targets = level_by_resharing([found[n] for n in names], [3, 1, 2, 3][: len(names)], 1.5, 2)
    expected = dict(zip(names, targets))
    for row in rows:
        assert row.target == pytest.approx(expected[source[row.doc_id]])
        assert row.source_size == found[source[row.doc_id]]
    for name in names:
        assert abs(taken[name] - expected[name]) <= 200
    applied = mixing.apply_mix(docs.unionByName(docs.where("doc_id = 3")))
    assert applied.columns == docs.columns
    copies = collections.Counter(r.doc_id for r in mixing.apply_mix(docs).collect())
    assert copies == {r.doc_id: r.taken // r.size for r in rows if r.taken}


def test_shards_are_even_and_stable(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"))
    names = [f"n{i}" for i in range(10)]
    before = {r.doc_id: r.shard_name for r in sharding.assign_shards(docs, names).collect()}
    after = {r.doc_id: r.shard_name for r in sharding.assign_shards(docs, [*names, "n10"]).collect()}
    sizes = collections.Counter(before.values())
    assert len(before) == 20_000 and max(sizes.values()) < 1.15 * min(sizes.values())
    moved = sum(before[k] != after[k] for k in before)
    assert moved < 0.2 * len(before)
    with pytest.raises(ValueError):
        sharding.lookup_table(["a", "a"])


def test_quality_on_held_out_labels(spark):
    good = [" ".join(words(i, 30 + i % 50)).capitalize() + "." for i in range(400)]
    bad = [" ".join(w.upper() + "!!" for w in words(i, 40)) if i % 2 else "spam " * 50 for i in range(200)]
    docs = table(spark, [*good, *bad, None, "", "."])
    labels = spark.createDataFrame([(i, int(i < 400), "x") for i in range(600)] + [(5, None, "x"), (None, 1, "x")],
                                   "doc_id long, quality int, text string")
    rows = {r.doc_id: r for r in quality.score_documents(docs, labels).collect()}
    assert len(rows) == 603 and all(0 <= r.score <= 1 for r in rows.values())
    held_out = [i for i in range(600) if rows[i].held_out]
    assert len(held_out) > 100
    assert sum(rows[i].predicted == int(i < 400) for i in held_out) >= 0.98 * len(held_out)
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.predicted}


def test_quality_without_labels_and_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score_documents(table(spark, ["a", None]), labels).collect()} == {0.5}
    empty = spark.createDataFrame([], DOCS)
    for rows in (quality.score_documents(empty, labels), mixing.mix_sources(empty), mixing.apply_mix(empty),
                 sharding.assign_shards(empty)):
        assert rows.count() == 0
