"""Quality rules against a plain version, and the verdict on typical good and bad texts."""

import re

from starlens.llm import quality_rules
from tests.llm.rows import words

SCHEMA = "doc_id long, text string, lang string, words string, kept int"


def plain_measures(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(found) - 2):
        places.setdefault(tuple(found[i: i + 3]), []).append(i)
    repeated = {i + step for at in places.values() if len(at) > 1 for i in at for step in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(found) < 50 or 100 * len(repeated) > 50 * len(found))


def test_measures_equal_a_plain_version(spark):
    # Made up for the test: odd white space, symbols, repeated lines, words and whole passages.
    texts = [None, "", " ", "\n\n", "a", "a b c", "a b c a b c", "x x x x", "a b c d a b c", " a\tb\x0bc\rd\x0c ",
             "é日本 🙂 #a |b| <c>", "one\none\n \none\ntwo\n", "a\r\na\n", " ".join(words(1, 40_000, 60)),
             "\n".join(" ".join(words(i % 5, 12)) for i in range(30)), "z" * 300_000]
    texts += [" ".join(words(i, 5 + 3 * i, 6)) for i in range(40)] + ["a b c"] * 2
    rows = [(i, text, ["en", None, "xx"][i % 3], "w", 7) for i, text in enumerate(texts)]
    judged = quality_rules.judge_texts(spark.createDataFrame(rows, SCHEMA)).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert len(judged) == len(texts)
    assert {r[0]: tuple(r)[1:] for r in judged} == {i: plain_measures(text) for i, text in enumerate(texts)}


def test_good_texts_stay_and_bad_ones_go(spark):
    prose = " ".join(f"the {a} of {b} is" for a, b in zip(words(1, 40), words(2, 40)))
    texts = {"prose": prose, "short": "the end", "symbols": prose.replace(" ", " ### "), "shouts": prose.replace(" ", "!! "),
             "no stop words": " ".join(words(3, 100)), "repeats": "the same old line " * 40,
             "menu": "\n".join(["the home page"] * 9 + [prose])}
    rows = [(i, text, "en", name, 0) for i, (name, text) in enumerate(texts.items())]
    rows += [(100, texts["no stop words"], "xx", "unlisted language", 0), (101, texts["no stop words"], None, "no language", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = quality_rules.keep_passing(docs)
    assert kept.columns == docs.columns
    assert {r.words for r in kept.collect()} == {"prose", "unlisted language", "no language"}
    assert quality_rules.keep_passing(docs.limit(0)).count() == 0
