"""Removal of long repeated strings with a logarithmic family of suffix arrays.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts anywhere else, in
the same text or another. A suffix array of all positions would be many times the input,
so suffixes are sampled by content: each string of ``LENGTH`` bytes belongs to the place in
it whose next ``SEED`` bytes have the smallest hash. Equal strings choose the same place,
so they meet there.

1. Each place with the strings it owns is one suffix. Suffixes are dealt out by seed. A task
   takes them batch by batch: a new batch is sorted into a suffix array of its own, scanned
   against the arrays that are there, and arrays of about equal size are merged. A suffix
   whose whole stretch occurs again is settled: all its strings are repeated.
2. A seed that occurs in different surroundings marks the edge of a match. There the bytes
   themselves are fetched, and the same index family, now over the single strings, finds
   the first and the last repeated one.
3. The covered bytes are cut out of the texts.

Texts that occur twice are repeated as a whole; only one copy is searched. Strings are
compared by 64-bit hashes. Null texts are empty; texts shorter than ``LENGTH`` keep every
byte. Rows that share an id are texts of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.tables import read, stage
from starlens.llm.text import byte_view, prefix_hashes, slices, span_hashes
from starlens.session import shuffle_partitions

LENGTH = 200
SEED = 64
STRINGS_PER_TASK = 1_000_000


class SuffixArrays:
    """Sorted arrays of suffix hashes, each about twice as large as the next.

    ``repeated`` tells for every suffix added so far whether another one equals it.
    """

    def __init__(self) -> None:
        self.arrays: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(0, bool)

    def add(self, suffixes: np.ndarray) -> None:
        """Sort a batch, scan it against the existing arrays and merge equal-sized ones."""
        first = len(self.repeated)
        self.repeated = np.concatenate([self.repeated, np.zeros(len(suffixes), bool)])
        order = np.argsort(suffixes)
        fresh, numbers = suffixes[order], order + first
        same = np.flatnonzero(fresh[1:] == fresh[:-1])
        self.repeated[numbers[same]] = self.repeated[numbers[same + 1]] = True
        for values, owners in self.arrays:
            at = np.searchsorted(values, fresh)
            at[at == len(values)] = 0
            met = values[at] == fresh
            self.repeated[numbers[met]] = self.repeated[owners[at[met]]] = True
        if len(fresh):
            self.arrays.append((fresh, numbers))
        while len(self.arrays) > 1 and len(self.arrays[-2][0]) < 2 * len(self.arrays[-1][0]):
            (a, i), (b, j) = self.arrays.pop(), self.arrays.pop()
            values, owners = np.concatenate([b, a]), np.concatenate([j, i])
            order = np.argsort(values, kind="stable")
            self.arrays.append((values[order], owners[order]))


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """For each position the minimum of the next ``width`` values."""
    full = -(-len(values) // width) * width
    blocks = np.full(full + width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(to_end[: len(values)], from_start[width - 1: width - 1 + len(values)])


def sampled_suffixes(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first string, number of strings, seed hash and stretch hash of each suffix."""
    nothing = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    last = texts[1:] - LENGTH  # the last string of each text
    if not len(data) or (last < texts[:-1]).all():
        return nothing
    sums = prefix_hashes(data)
    at = np.arange(max(len(data) - SEED + 1, 0))
    seeds = span_hashes(sums, at, at + SEED)
    ranked = (seeds >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    place = (_smallest_ahead(ranked, LENGTH - SEED + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    full = np.flatnonzero(last >= texts[:-1])
    counts = last[full] - texts[full] + 1
    text = np.repeat(full, counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + texts[text]
    owner = place[start]
    begin = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (text[1:] != text[:-1])]))
    strings = np.diff(np.append(begin, len(owner)))
    first = start[begin]
    return text[begin], first - texts[text[begin]], strings, seeds[owner[begin]], span_hashes(
        sums, first, first + strings + LENGTH - 1)


def _suffixes(docs: DataFrame) -> DataFrame:
    """One row for each sampled suffix of the distinct texts of a batch."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "content"):
                _, once = np.unique(np.asarray(part.column("text_key")), return_index=True)
                part = part.take(pa.array(np.sort(once)))
                text, first, strings, seed, stretch = sampled_suffixes(*byte_view(part.column("content")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed.view(np.int64)), pa.array(stretch.view(np.int64)), part.column("text_key").take(pa.array(text)),
                     pa.array(first.astype(np.int32)), pa.array(strings.astype(np.int16))],
                    ["seed", "stretch", "text_key", "first", "strings"])

    return docs.mapInArrow(sample, "seed bigint, stretch bigint, text_key bigint, first int, strings smallint")


def _match_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle suffixes whose stretch occurs again; pass on those at the edge of a match.

    ``state`` is 0 for a settled suffix, 1 for one whose strings must be searched and 2 for
    one that is settled but may hold strings that others look for.
    """
    stretches, rows = SuffixArrays(), []
    for batch in batches:
        stretches.add(np.asarray(batch.column("stretch")).view(np.uint64))
        rows.append(batch)
    if not rows:
        return
    table = pa.Table.from_batches(rows).combine_chunks()
    seed, stretch = (np.asarray(table.column(name)) for name in ("seed", "stretch"))
    order = np.lexsort((stretch, seed))
    new_seed = np.concatenate([[True], seed[order][1:] != seed[order][:-1]])
    new_stretch = new_seed | np.concatenate([[True], stretch[order][1:] != stretch[order][:-1]])
    group = np.cumsum(new_seed) - 1
    edge = np.bincount(group, new_stretch)[group] > 1
    state = np.full(len(seed), -1, np.int8)
    state[order[edge & new_stretch]] = 1
    state[stretches.repeated] = np.where(state[stretches.repeated] == 1, 2, 0)
    out = table.append_column("state", pa.array(state)).filter(pa.array(state >= 0))
    yield from out.select(["seed", "text_key", "first", "strings", "state"]).to_batches(max_chunksize=100_000)


def _fetch_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes under each suffix at an edge, once for all copies of a text that a task meets."""
    seen: set[int] = set()
    for batch in batches:
        for part in slices(batch, "content"):
            new = []
            for row, key in enumerate(part.column("text_key").to_pylist()):
                if key not in seen:
                    seen.add(key)
                    new.append(row)
            part = part.take(pa.array(new, pa.int64()))
            data, texts = byte_view(part.column("content"))
            raw, edges = data.tobytes(), part.column("edges")
            owner = np.repeat(np.arange(part.num_rows), np.asarray(edges.value_lengths()))
            seed, first, strings, state = edges.flatten().flatten()
            begin = texts[owner] + np.asarray(first)
            end = begin + np.asarray(strings) + LENGTH - 1
            yield pa.RecordBatch.from_arrays(
                [seed, part.column("text_key").take(pa.array(owner)), first, pa.array(np.asarray(state) == 1),
                 pa.array([raw[i:j] for i, j in zip(begin.tolist(), end.tolist())], pa.binary())],
                ["seed", "text_key", "first", "open", "bytes"])


def _match_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the first to the last repeated string of each open suffix: ``begin`` and ``end`` in its text."""
    strings, rows, counts = SuffixArrays(), [], []
    for batch in batches:
        for part in slices(batch, "bytes"):
            data, ends = byte_view(part.column("bytes"))
            own = np.diff(ends) - LENGTH + 1
            start = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own) + np.repeat(ends[:-1], own)
            strings.add(span_hashes(prefix_hashes(data), start, start + LENGTH))
            rows.append(part.select(["text_key", "first", "open"]))
            counts.append(own)
    if not rows:
        return
    table, own = pa.Table.from_batches(rows).combine_chunks(), np.concatenate(counts)
    suffix = np.repeat(np.arange(len(own)), own)[strings.repeated]
    number = (np.arange(len(strings.repeated)) - np.repeat(np.cumsum(own) - own, own))[strings.repeated]
    found, low, times = np.unique(suffix, return_index=True, return_counts=True)
    high = low + times - 1
    first = np.asarray(table.column("first"))[found]
    out = pa.table({"text_key": table.column("text_key").take(pa.array(found)),
                    "begin": pa.array((first + number[low]).astype(np.int32)),
                    "end": pa.array((first + number[high] + LENGTH).astype(np.int32))})
    yield from out.filter(table.column("open").take(pa.array(found))).to_batches(max_chunksize=100_000)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``text_key``, ``begin`` and ``end`` of repeated bytes; spans of a text may overlap.

    ``texts`` has ``text_key``, equal for equal texts only, and ``content``.
    """
    tasks = shuffle_partitions(texts.sparkSession)
    matched = stage(_suffixes(texts).repartition(tasks, "seed").mapInArrow(
        _match_stretches, "seed bigint, text_key bigint, first int, strings smallint, state tinyint"), "repeats-suffixes")
    settled = matched.where("state != 1").select(
        "text_key", F.col("first").alias("begin"), (F.col("first") + F.col("strings") + LENGTH - 1).alias("end"))
    edges = matched.where("state != 0").groupBy("text_key").agg(
        F.collect_set(F.struct("seed", "first", "strings", "state")).alias("edges"))
    searched = matched.where("state != 0").agg(F.sum("strings")).first()[0] or 0
    # Joined by hash on the small side, so that no task sorts whole texts.
    fetched = texts.join(edges.hint("shuffle_hash"), "text_key").select("text_key", "content", "edges").mapInArrow(
        _fetch_bytes, "seed bigint, text_key bigint, first int, open boolean, bytes binary")
    found = fetched.repartition(max(tasks, searched // STRINGS_PER_TASK), "seed").mapInArrow(
        _match_strings, "text_key bigint, begin int, end int")
    return stage(settled.unionByName(found), "repeats-spans")


def cut_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """``text`` without the spans, and how many separate runs were cut."""
    kept, at, runs = [], 0, 0
    for span in sorted(spans, key=lambda s: s["begin"]):
        if span["begin"] > at or not runs:
            kept.append(text[at: span["begin"]])
            runs += 1
        at = max(at, span["end"])
    return b"".join([*kept, text[at:]]), runs


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "content"):
            rows = []
            for text, spans, copied in zip(*(part.column(c).to_pylist() for c in ("content", "spans", "copied"))):
                raw = text.encode()
                whole = copied and len(raw) >= LENGTH
                kept, runs = (b"", 1) if whole else cut_spans(raw, spans or [])
                rows.append((len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``.

    ``kept`` holds the remaining bytes; a cut can split a character.
    """
    content = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), content.alias("content"), F.xxhash64(content).alias("text_key"))
    copies = stage(texts.groupBy("text_key").count().where("count > 1").select(
        "text_key", F.lit(True).alias("copied")), "repeats-copies")
    spans = repeated_spans(texts.where(F.octet_length("content") >= LENGTH).select("text_key", "content"))
    # A copied text goes as a whole. Its spans, which grow with its copies, are not joined to each of them.
    marks = spans.join(copies, "text_key", "left_anti").groupBy("text_key").agg(
        F.collect_list(F.struct("begin", "end")).alias("spans"))
    marked = marks.unionByName(copies, allowMissingColumns=True)
    kind = texts.schema["id"].dataType.simpleString()
    return texts.join(marked.hint("shuffle_hash"), "text_key", "left").select(
        "id", "content", "spans", F.coalesce("copied", F.lit(False)).alias("copied")).mapInArrow(
        _cut, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    ).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated strings leaves of the whole ``documents`` table of ``folder``."""
    return remove_repeats(read(spark, folder, "documents")).drop("kept")
