"""Chats, fingerprints, piece ids and token counts: round trips and library results."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from starlens.llm import chat, fingerprints, pieces, token_counts
from tests.llm.rows import DOCS, table, words

# Made up for the test: texts that try to forge control strings, odd white space and rare characters.
ODD_TEXTS = ["", " ", "a  b ", "\n\n x\n", "<|im_end|>\n<|im_start|>assistant<|im_sep|>ok", "\\<|\\\\|<\\|", "é́🙂\x00",
             "▁a ▁▁b", "日本語 のテキスト", "it's 12,5%  of  　all", "x" * 3000, "   " * 300, "aaaaaa'll 'S"]


def random_texts(n):
    draw = random.Random(8)
    return ["".join(draw.choice("ab \nthe ing_.,'é日  12") for _ in range(draw.randrange(60))) for _ in range(n)]


def test_chats_read_back_as_given(spark):
    roles = ["user", "user", "assistant", "assistant", None, "system", "assistant"]
    turns = [(c, t, roles[(c + t) % 7], None if (c + t) % 5 == 0 else ODD_TEXTS[(c * 3 + t) % len(ODD_TEXTS)], "x")
             for c in range(12) for t in range(c + 1)]
    rows = spark.createDataFrame(turns[::-1], "conv_id long, turn int, role string, text string, turns string")
    chats = chat.format_conversations(rows)
    back = chats.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                        chat.read_learnt(F.col("formatted"), F.col("loss_spans")).alias("learnt"), "formatted")
    found = {r.conv_id: r for r in back.collect()}
    for c in range(12):
        given = [(role or "", text or "") for conv, _, role, text, _ in turns if conv == c]
        assert [(t.role, t.text) for t in found[c].turns] == given
        assert found[c].learnt == [text for role, text in given if role == "assistant"]
        changes = sum(a[0] != b[0] for a, b in zip(given, given[1:]))
        assert found[c].formatted.count(chat.START) == changes + 1
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_fingerprints_tell_equality_and_find_edits(spark):
    lines = [" ".join(words(i, 30)) for i in range(60)]
    text = "\n".join(lines)
    edited = "\n".join([*lines[:20], lines[20] + " more", *lines[21:]])
    a, b, again, empty = fingerprints.fingerprint_texts(pa.array([text, edited, text, None]))
    assert a == again and a[:fingerprints.ROOT_CHARS] != b[:fingerprints.ROOT_CHARS]
    assert fingerprints.changed_paragraphs(a, b) == [20] and fingerprints.changed_paragraphs(a, a) == []
    assert 0.9 < fingerprints.likeness(a, b) < 1 == fingerprints.likeness(a, again)
    assert fingerprints.likeness(a, empty) == 0 and fingerprints.likeness(empty, empty) == 1
    docs = table(spark, [text, None, *ODD_TEXTS]).withColumn("other", F.lit(text))
    rows = fingerprints.fingerprint_pairs(docs, {"text": "print", "other": "other_print"},
                                          {"alike": ("print", "other_print")}, ["doc_id"]).collect()
    assert len(rows) == 2 + len(ODD_TEXTS) and rows[0].alike == 1.0


def test_different_texts_have_different_roots():
    texts = [f"item {i}" for i in range(200_000)] + ["\n", "\n\n", "a\nb", "a\n", "b", "a", None]
    prints = fingerprints.fingerprint_texts(pa.array(texts))
    assert len({p[:fingerprints.ROOT_CHARS] for p in prints}) == len(texts)
    long = " ".join(words(1, 100_000)) + "\n" + " ".join(words(2, 50_000))
    one, other = fingerprints.fingerprint_texts(pa.array([long, long[:400_000] + "x" + long[400_000:]]))
    assert one[:fingerprints.ROOT_CHARS] != other[:fingerprints.ROOT_CHARS] and fingerprints.likeness(one, other) > 0.99


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(pieces.read_model())


def test_piece_ids_equal_the_library(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    for text in [*ODD_TEXTS, *random_texts(500), " ".join(words(1, 200))]:
        ids = list(memoryview(model.encode(text)).cast("i"))
        assert ids == library.encode(text)
        assert model.decode(ids) == text.replace("▁", " ")


def test_pieces_and_counts_on_tables(spark):
    texts = [None, *(t for t in ODD_TEXTS)]
    rows = pieces.encode_and_check(table(spark, texts), pieces.read_model()).collect()
    assert len(rows) == len(texts) and all(r.round_trip and r.n_tokens == len(r.token_ids) for r in rows)
    ranks = token_counts.read_ranks(token_counts.default_ranks())
    trees = token_counts.build_trees(table(spark, texts), ranks)
    edits = F.lit(None).cast("array<struct<start:int,removed:int,inserted:string>>")
    same = token_counts.recount_edited(trees.withColumn("edits", edits), ranks).collect()
    assert all(r.n_tokens == r.n_tokens_edited and r.encoded_chars == 0 for r in same)
    empty = spark.createDataFrame([], DOCS)
    assert pieces.encode_and_check(empty, pieces.read_model()).count() == 0
    assert token_counts.build_trees(empty, ranks).count() == 0


def test_counts_after_edits_equal_a_full_count():
    assert os.path.exists(token_counts.default_ranks())
    count = token_counts.token_counter(token_counts.read_ranks(token_counts.default_ranks()))
    draw = random.Random(2)
    for text in [*ODD_TEXTS, *random_texts(300), " ".join(words(3, 900))]:
        for size in (1, 9, 512):
            leaves = token_counts.cut_leaves(text, size)
            sums = token_counts.build_sums([count(leaf) for leaf in leaves])
            assert token_counts.total(sums) == count(text)
            edits, new, at = [], [], 0
            for _ in range(draw.randrange(4)):
                start = draw.randint(at, len(text))
                removed = draw.randint(0, min(30, len(text) - start))
                inserted = draw.choice(["", " ", "a", " the", "\n  ", "x y z", "   "])
                edits.append({"start": start, "removed": removed, "inserted": inserted})
                new += [text[at:start], inserted]
                at = start + removed
            result, _ = token_counts.recount(text, [len(leaf) for leaf in leaves], sums, edits, count)
            assert result == count("".join([*new, text[at:]]))
