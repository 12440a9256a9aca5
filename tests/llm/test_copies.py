"""Exact copies, similar texts and repeated strings against brute-force versions."""

import collections
import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from starlens.llm import exact_dedup, ngram_join, repeats
from tests.llm.rows import DOCS, table, words


def test_exact_copies(spark):
    texts = ["a", "b", None, "", "a", "a ", "c"] + ["many"] * 40
    docs = table(spark, texts).unionByName(table(spark, ["c"], start=6))
    for share in (0.5, 0.05):
        rows = exact_dedup.find_copies(docs, share=share).collect()
        assert len(rows) == len(texts) + 1
        groups = collections.defaultdict(list)
        for row in rows:
            text = texts[row.doc_id] or ""
            groups[text].append(row)
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        for group in groups.values():
            assert {r.keep_id for r in group} == {max(r.doc_id for r in group)}
            assert {r.group_size for r in group} == {len(group)}
            assert [r.doc_id for r in group if r.kept] == [max(r.doc_id for r in group)]
        kept = exact_dedup.drop_copies(docs, share=share)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(max(r.doc_id for r in g) for g in groups.values())


def similar_texts():
    base = words(1, 120)
    texts = [None, "", " \t\n", "one two", "ONE two", "one two three"]
    for i in range(60):
        copy, draw = list(base), random.Random(i)
        for _ in range(draw.randrange(6)):
            copy[draw.randrange(len(copy))] = f"new{draw.randrange(10_000)}"
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 5
    texts += [" ".join(words(100 + i, 50) + base[:40]) for i in range(30)]
    return texts


def groups_by_brute_force(texts, size, percent):
    sets = []
    for text in texts:
        found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        whole = {tuple(found)} if found else set()
        sets.append({tuple(found[i:i + size]) for i in range(len(found) - size + 1)} or whole)
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_pages_of_one_template(spark):
    """Many pages share most words, too few for a link: trying all pairs of them would take hours."""
    pages = 30_000
    own = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda i: F.concat_ws("x", "id", i)), " ")
    template = F.lit(" ".join(f"word{i}" for i in range(100)))
    docs = spark.range(pages).select(F.col("id").alias("doc_id"), F.concat_ws(" ", template, own).alias("text"))
    twins = docs.where("doc_id < 10").withColumn("doc_id", F.col("doc_id") + pages).withColumn("text", F.concat("text", F.lit(" end")))
    found = ngram_join.join_similar(docs.unionByName(twins))
    linked = found.where("component_id != doc_id").collect()
    assert sorted((r.doc_id, r.component_id) for r in linked) == [(pages + i, i) for i in range(10)]


def test_similar_texts(spark, monkeypatch):
    texts = similar_texts()
    expected = groups_by_brute_force(texts, 4, 85)
    for fragment in (ngram_join.FRAGMENT_NGRAMS, 500):
        monkeypatch.setattr(ngram_join, "FRAGMENT_NGRAMS", fragment)
        rows = ngram_join.join_similar(table(spark, texts)).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == expected
    kept = ngram_join.drop_similar(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, _, g in expected})


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    for find in (exact_dedup.find_copies, exact_dedup.drop_copies, ngram_join.join_similar, ngram_join.drop_similar,
                 repeats.remove_repeats):
        assert find(empty).count() == 0


def cut_by_brute_force(texts, length):
    raw = [(text or "").encode() for text in texts]
    seen = collections.Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for number, text in enumerate(raw):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int((gone[1:] < gone[:-1]).sum())
        out.append((number, len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_strings(spark):
    passage = "é".join(words(5, 60))
    texts = [None, "", "short", passage[:90], "x" * 900, "ab" * 150, " ".join(words(9, 300))]
    texts += [" ".join(words(i, 80)) + passage[i: 120 + 20 * i] + " ".join(words(50 + i, 80)) for i in range(12)]
    texts += [texts[8], texts[9]]
    rows = repeats.remove_repeats(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows) == cut_by_brute_force(
        texts, repeats.LENGTH)


def test_suffix_arrays_find_every_repeat_across_batches():
    draw = np.random.default_rng(3)
    family, batches = repeats.SuffixArrays(), []
    for size in (5, 0, 40, 1, 1, 300, 20, 20):
        batches.append(draw.integers(0, 500, size).astype(np.uint64))
        family.add(batches[-1])
    values = np.concatenate(batches)
    found, counts = np.unique(values, return_counts=True)
    assert (family.repeated == np.isin(values, found[counts > 1])).all()
    sizes = [len(array) for array, _ in family.arrays]
    assert sum(sizes) == len(values) and all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))
