"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Each text is measured (length, symbols, stop words, repeated lines and words), and each row
of ``THRESHOLDS`` bounds one ratio of these measures. A text is kept if it passes the base
rules and every threshold. All of it is one narrow projection: rows never move, and a text
is handled where it is read.

A word is a run of characters other than ASCII white space. Repeated three-word runs are
told apart by 64 bits of hash within one text.

Null texts are empty; an empty text has no words and fails the base rules. Languages without
a list of stop words, null included, are not judged by stop words. Rows are judged on their
own, so repeated rows give equal results and an empty table gives an empty one. Other columns
are never looked at.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.tables import read

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to in a is that it for as was with be by on not he his but at are this have from or had an they which",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou son",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si",
}


class Threshold(NamedTuple):
    """Bounds on ``measure / per``; a missing bound is open."""

    measure: str
    per: str
    least: float | None
    most: float | None


THRESHOLDS = (
    Threshold("word_chars", "n_words", 2.0, 15.0),
    Threshold("n_symbols", "n_words", None, 0.1),
    Threshold("n_exclamations", "n_words", None, 0.1),
    Threshold("n_stop_words", "n_judged_words", 0.02, None),
    Threshold("n_dup_lines", "n_lines", None, 0.5),
)


def _characters(text: Column, wanted: str) -> Column:
    """How many of the characters ``wanted`` a text holds."""
    return F.length(F.regexp_replace(text, f"[^{wanted}]+", "")).cast("long")


def _in_order(runs: Column) -> Column:
    """The runs of a text with their places, equal ones next to each other.

    ``runs`` holds the hash of the run that starts at each word. Texts that repeat none have
    nothing to sort and give null.
    """
    placed = F.transform(runs, lambda run, place: F.struct(run.alias("run"), place.alias("place")))
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.sort_array(placed))


def _words_in_repeats(ordered: Column) -> Column:
    """Words covered by three-word runs that occur more than once."""
    fewer = F.size(ordered) - 1
    twins = F.zip_with(F.slice(ordered, F.lit(1), fewer), F.slice(ordered, F.lit(2), fewer),
                       lambda a, b: F.when(a["run"] == b["run"], F.array(a["place"], b["place"])))
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda pair: pair.isNotNull()))))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate(places, start, lambda seen, place: F.struct(
        place.alias("last"), (seen["words"] + F.least(F.lit(3), place - seen["last"])).alias("words")),
        lambda seen: seen["words"])
    return F.when(ordered.isNull(), F.lit(0).cast("long")).otherwise(covered)


def measure_texts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` as the struct ``doc``, with the measures that thresholds refer to."""
    bare = F.btrim("text", F.lit(WHITE_SPACE))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(lang_col).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = rows.select(
        "doc", "lang", "text",
        F.when(bare != "", F.split(bare, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"))
    words = F.col("words")
    runs = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, place: F.xxhash64(word, F.get(words, place + 1), F.get(words, place + 2)))
    listed, stops = F.lit(False), F.lit(0)
    for lang, listing in STOP_WORDS.items():
        speaks = F.coalesce(F.col("lang") == lang, F.lit(False))
        listed = listed | speaks
        stops = F.when(speaks, F.size(F.filter(words, lambda word: word.isin(listing.split())))).otherwise(stops)
    measured = split.select(
        "doc", F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _characters(F.col("text"), SYMBOLS).alias("n_symbols"),
        _characters(F.col("text"), "!").alias("n_exclamations"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        stops.cast("long").alias("n_stop_words"),
        F.when(listed, F.size(words)).otherwise(0).cast("long").alias("n_judged_words"),
        runs.alias("runs"))
    ordered = measured.withColumn("runs", _in_order(F.col("runs")))
    return ordered.withColumn("n_repeat_words", _words_in_repeats(F.col("runs"))).drop("runs")


def passes(thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """The table of thresholds as one condition; a ratio to nothing passes."""
    def within(rule: Threshold) -> Column:
        measure, per = F.col(rule.measure), F.col(rule.per)
        bounds = [measure >= per * rule.least] if rule.least is not None else []
        bounds += [measure <= per * rule.most] if rule.most is not None else []
        return reduce(Column.__and__, bounds, F.lit(True)) | (per == 0)

    return reduce(Column.__and__, map(within, thresholds), F.lit(True))


def judge_texts(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS, text_col: str = "text",
                lang_col: str = "lang") -> DataFrame:
    """``docs`` as the struct ``doc`` with its measures, ``base_failed`` and ``kept``."""
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT))
    measured = measure_texts(docs, text_col, lang_col)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes(thresholds))


def keep_passing(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """The documents that pass all rules, columns unchanged."""
    return judge_texts(docs, thresholds).where("kept").select("doc.*")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every row of the ``documents`` table of ``folder``."""
    return judge_texts(read(spark, folder, "documents")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
