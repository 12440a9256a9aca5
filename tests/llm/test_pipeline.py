"""The corpus pipeline from end to end: every stage works on what the one before it kept."""

import collections

from pyspark.sql import functions as F

import corpus_pipeline
from starlens.llm import exact_dedup, ngram_join
from starlens.llm.tables import read, stage
from tests.oracle import sf_dir


def test_pipeline_stages(spark):
    folder = sf_dir("0.001")
    documents = read(spark, folder, "documents")
    tables = [documents]
    for name, apply in corpus_pipeline.STAGES:
        tables.append(stage(apply(spark, tables[-1], folder), "pipeline-test"))
    good, distinct, different, mixed, encoded = tables[1:]
    for kept in (good, distinct, different, mixed):
        assert kept.schema == documents.schema

    labels = good.join(read(spark, folder, "labels"), "doc_id").groupBy("quality").count().collect()
    kept = {row["quality"]: row["count"] for row in labels}
    assert kept[1] > 9 * kept.get(0, 0)

    texts = good.select(F.coalesce("text", F.lit("")).alias("text")).distinct()
    assert distinct.count() == texts.count() < good.count()
    assert exact_dedup.drop_copies(distinct).count() == distinct.count()

    groups = ngram_join.join_similar(distinct, size=5, percent=80)
    assert sorted(r.doc_id for r in different.collect()) == sorted(
        r.component_id for r in groups.select("component_id").distinct().collect())

    times = collections.Counter(r.doc_id for r in mixed.collect())
    assert set(times) <= {r.doc_id for r in different.collect()} and set(times.values()) <= {1, 2}

    rows = encoded.collect()
    assert collections.Counter(r.doc_id for r in rows) == times
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) > 0 for r in rows)


def test_run_writes_the_same_documents_again(spark):
    runs = [sorted((r.doc_id, r.n_tokens) for r in corpus_pipeline.run(spark, sf_dir("0.001")).collect()) for _ in range(2)]
    assert runs[0] and runs[0] == runs[1]
