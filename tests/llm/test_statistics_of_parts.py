"""Phrase mining and cross-tokenizer alignment against plain versions."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from starlens.llm import collocations
from starlens.llm.parts import map_parts, read_answers, with_answers
from tests.llm.rows import words

SCHEMA = "doc_id long, text string, lang string, part int, keys string, n int"


def table(spark, texts):
    return spark.createDataFrame([(i, text, lang, 1, "k", 2) for i, (text, lang) in enumerate(texts)], SCHEMA)


def plain_phrases(texts, least, longest, top):
    held, total = defaultdict(Counter), Counter()
    for text, lang in texts:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(found)
            for size in range(1, longest + 1):
                held[lang].update(tuple(found[i: i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, counts in held.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        within = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    within[p[i: i + size]] = max(within[p[i: i + size]], a)
        rows = []
        for p, a in frequent.items():
            if within[p] < a:
                score, cut = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_parts_of_one_task_meet_their_answers_one_at_a_time(spark):
    parts = spark.createDataFrame([(i, [i, 100, -1], [1, 1, 1]) for i in range(40)], "part long, keys array<long>, counts array<long>")
    known = spark.createDataFrame([(i, 7 * i) for i in range(101)], "key long, n long")

    def look(part):
        found = read_answers(part.column("answers")[0], 3, ["n"])[0]
        return pa.table({"part": part.column("part"), "rows": [part.num_rows], "found": [found.tolist()]})

    rows = map_parts(with_answers(parts.coalesce(1), known), look, "part long, rows long, found array<long>").collect()
    assert sorted(map(tuple, rows)) == [(i, 1, [7 * i, 700, 0]) for i in range(40)]


def test_phrases_equal_a_plain_version(spark):
    # Made up for the test: marks inside and between words, odd white space, copies and one hot phrase.
    texts = [(" ".join(words(i, 80, 12)), ["en", "de", None][i % 3]) for i in range(90)]
    texts += [("One  two\tthree four, five. One two three four FIVE six!", "en")] * 60
    texts += [("a a a a a a", "de")] * 20 + [(None, "en"), ("", None), (".,;", "xx"), ("é\x0bé é É\r日本 x", ""), (" ", "fr")]
    texts += [(" ".join(words(7, 60_000, 30)), "long")]
    for least, longest, top in ((10, 5, 50), (2, 3, 2000)):
        rows = collocations.mine_phrases(table(spark, texts), least, longest, top).collect()
        assert sorted(tuple(r) for r in rows) == plain_phrases(texts, least, longest, top)


def test_phrases_of_nothing(spark):
    assert collocations.mine_phrases(table(spark, [(None, None), ("a b", "en")]), 5).count() == 0
    assert collocations.mine_phrases(table(spark, [("a", "en")]).limit(0)).count() == 0


def test_only_words_are_looked_up_by_parts(spark, monkeypatch):
    # Looking phrases up too would cost each part more the more phrases of the whole table are frequent.
    asked = []
    monkeypatch.setattr(collocations, "with_answers", lambda *given: asked.append(given) or with_answers(*given))
    assert collocations.mine_phrases(table(spark, [("a b c d e", "en")] * 5), 5).count() == 1
    assert len(asked) == 1


def test_words_are_looked_up_in_blocks(spark, monkeypatch):
    # One answer a word would make more rows of the same text the more words of the whole table are frequent.
    asked = []
    monkeypatch.setattr(collocations, "with_answers", lambda *given: asked.append(with_answers(*given)) or asked[-1])
    text = " ".join(f"w{i}" for i in range(500))
    assert collocations.mine_phrases(table(spark, [(text, "en")] * 3), 3).count() == 496
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert all(0 < len(row.answers) <= buckets for row in asked[0].select("answers").collect())


def test_texts_are_cut_at_rare_pairs(spark, monkeypatch):
    # Runs across rare pairs would be moved for nothing, and more of them the more words are frequent.
    made = []
    monkeypatch.setattr(collocations, "map_parts", lambda *given: made.append(map_parts(*given)) or made[-1])
    text = "a b c. " * 5 + "c a b. b a c. a c b."
    found = collocations.mine_phrases(table(spark, [(text, "en")]), 5).collect()
    assert sorted(row.phrase for row in found) == ["a b", "a b c"]
    # "a b", "b c" and "a b c"; the other orders of the three words are rare.
    assert sum(row.runs for row in made[-1].collect()) == 3


def test_runs_of_a_common_pair_are_spread():
    ids = np.stack([np.full(9000, 1), np.full(9000, 2), np.arange(3, 9003), np.zeros(9000, int)], 1).ravel()
    runs, counts = collocations.distinct_runs(ids, 5)
    bucket = collocations.deal_runs(runs, 9)
    assert counts[(runs[0] == 1) & (runs[2] == 0)].tolist() == [9000]
    assert np.bincount(bucket[runs[0] == 1], minlength=9).max() < 1500


def test_dense_and_sparse_tiles_count_alike():
    draw = np.random.default_rng(3)
    left = np.concatenate([draw.integers(1, 700, 400_000), draw.integers(1, 10**6, 50_000), np.full(10, 2**31 - 1)])
    right = np.concatenate([draw.integers(1, 1500, 400_000), draw.integers(1, 10**6, 50_000), np.full(10, 2**31 - 1)])
    keys, counts, place = collocations.count_pairs(left, right)
    codes = left << 32 | right
    pairs, held = np.unique(codes, return_counts=True)
    assert (keys[place] == codes).all()
    assert dict(zip(keys.tolist(), counts.tolist())) == dict(zip(pairs.tolist(), held.tolist()))
