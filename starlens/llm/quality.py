"""Quality classifier: regularised quadratic discriminant over document statistics.

Each text becomes a short vector of statistics (shares of symbols, capitals and digits,
repeated words, word length and so on), square-rooted or logged so that its spread is
roughly normal. Every class gets its own mean and covariance, the covariance shrunk
towards a diagonal one so that few labels suffice and constant statistics do no harm. The
score is the probability of class 1: the difference of the two log densities, each a
Mahalanobis distance through a Cholesky factor computed once.

The class moments are Spark aggregates over all labelled training rows; the model is two
small matrices. Scoring reads texts batch by batch and shuffles nothing.

Null texts are empty, and an empty text gets a score like any other. Null labels and
labels of absent documents are ignored; a document labelled twice counts twice. With
labels of one class only, or none, every text scores that class's share (0.5 without
labels). Language, source and id are never inputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.tables import read, stage
from starlens.llm.text import byte_view, prefix_hashes, slices, span_hashes, words

STATISTICS = ("symbols", "marks", "capitals", "digits", "bars", "repeats", "variety", "word_length", "spaces", "length")
SHRINKAGE = 0.1
THRESHOLD = 0.7
HELD_OUT_FOLD = 2

_KIND = np.zeros((5, 256), bool)
_KIND[0][[ord(c) for c in "#$%&*+<=>@\\^_`{|}~[]"]] = True
_KIND[1][[ord(c) for c in "!?"]] = True
_KIND[2][65:91] = True
_KIND[3][48:58] = True
_KIND[4][ord("|")] = True


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of a string column."""
    data, texts = byte_view(column)
    size = np.maximum(np.diff(texts), 1).astype(float)
    out = np.zeros((len(column), len(STATISTICS)))
    for i, kind in enumerate(_KIND):
        seen = np.concatenate([[0], np.cumsum(kind[data])])
        out[:, i] = np.sqrt(np.diff(seen[texts]) / size)
    starts, ends, first = words(data, texts)
    hashes = span_hashes(prefix_hashes(data, fold_case=True), starts, ends)
    count = np.diff(first)
    full = np.maximum(count, 1)
    owner = np.repeat(np.arange(len(column)), count)
    again = np.zeros(len(starts), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((hashes, owner))
    new = np.ones(len(starts), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[1:] != owner[:-1])
    letters = np.bincount(owner, ends - starts, len(column))
    out[:, 5] = np.sqrt(np.bincount(owner, again, len(column)) / full)
    # Distinct words grow about as a power of all words; the exponent hardly depends on length.
    out[:, 6] = (np.log1p(np.bincount(owner, new, len(column))) + 0.1) / (np.log1p(count) + 0.1)
    out[:, 7] = np.log1p(letters / full)
    out[:, 8] = np.sqrt(np.maximum(np.diff(texts) - letters, 0) / size)
    out[:, 9] = np.log1p(count)
    return out


@dataclass(frozen=True)
class Discriminant:
    """Class log shares, means, inverse Cholesky factors and log determinants."""

    log_share: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        if not len(self.mean):
            return np.full(len(statistics), float(np.exp(self.log_share[1])))
        log_density = [
            self.log_share[k] - 0.5 * self.log_det[k]
            - 0.5 * (((statistics - self.mean[k]) @ self.whiten[k].T) ** 2).sum(axis=1) for k in (0, 1)]
        return 1.0 / (1.0 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500)))


def discriminant(count: np.ndarray, total: np.ndarray, products: np.ndarray, shrinkage: float) -> Discriminant:
    """The model for two classes' row counts, sums and sums of outer products."""
    if min(count) < 2:
        share = (count[1] / count.sum()) if count.sum() else 0.5
        return Discriminant(np.log(np.clip([1 - share, share], 1e-12, 1)), *[np.zeros(0)] * 3)
    mean = total / count[:, None]
    covariance = products / count[:, None, None] - np.einsum("ki,kj->kij", mean, mean)
    pooled = np.einsum("k,kii->i", count / count.sum(), covariance) + 1e-4
    factors = [np.linalg.cholesky((1 - shrinkage) * c + shrinkage * np.diag(pooled)) for c in covariance]
    return Discriminant(np.log(count / count.sum()), mean, np.array([np.linalg.inv(f) for f in factors]),
                        np.array([2 * np.log(np.diag(f)).sum() for f in factors]))


def is_held_out(id_col: str) -> Column:
    """Whether a row's label is kept from training: a quarter of the ids, by CRC-32."""
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return F.crc32(key) % 4 == HELD_OUT_FOLD


def document_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``statistics`` of every row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = text_statistics(part.column("text"))
                flat = pa.array(found.ravel())
                ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(STATISTICS))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(ends, flat)], ["id", "statistics"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"id {kind}, statistics array<double>")


def fit(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
        shrinkage: float = SHRINKAGE) -> Discriminant:
    """Learn from every labelled row that is not held out."""
    n = len(STATISTICS)
    train = labels.where(F.col(label_col).isin(0, 1) & ~is_held_out(id_col)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    x = F.col("statistics")
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    moments = statistics.join(train, "id").groupBy("label").agg(
        F.count(F.lit(1)), *[F.sum(x[i]) for i in range(n)], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()
    count, total, products = np.zeros(2), np.zeros((2, n)), np.zeros((2, n, n))
    for row in moments:
        k = int(row[0])
        count[k], total[k] = row[1], row[2: 2 + n]
        for (i, j), value in zip(pairs, row[2 + n:]):
            products[k, i, j] = products[k, j, i] = value
    return discriminant(count, total, products, shrinkage)


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its id, ``held_out``, ``score`` and ``predicted``."""
    statistics = stage(document_statistics(docs, id_col, text_col), "quality-statistics")
    model = fit(statistics, labels, id_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("statistics").flatten()).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(rows))], ["id", "score"])

    kind = statistics.schema["id"].dataType.simpleString()
    return statistics.mapInArrow(score, f"id {kind}, score double").select(
        F.col("id").alias(id_col), is_held_out("id").alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``, columns unchanged."""
    model = fit(stage(document_statistics(docs, id_col, text_col), "quality-statistics"), labels, id_col)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = pa.RecordBatch.from_arrays([batch.column(place)], ["text"])
            good = [model.score(text_statistics(part.column("text"))) >= threshold for part in slices(named, "text")]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table of ``folder``, learnt from ``labels``."""
    return score_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))
