"""Phrase collocations: runs of words that occur together more often than their parts suggest.

Each slice of texts deals its distinct words into buckets, as one compressed block each. Equal
words meet in a bucket, which counts and numbers them, frequent ones first, and answers each
block with the numbers of its words. So a word of a slice never becomes a row of its own, and
what is moved grows with the texts only, not with the number of words that are frequent.

A text becomes a sequence of the numbers of its frequent words. Each slice counts its distinct
pairs of neighbours, and learns with one bit for each of them whether it is frequent in the whole
table. Texts are cut at rare pairs, which no frequent phrase holds. Of what is left, each slice
counts its distinct runs of up to the longest phrase's words. The plane of all pairs is cut into square
tiles. A tile that many pairs fall into is counted by direct address, one counter a cell;
the pairs of all sparse tiles are sorted and counted together.

Runs that begin with the same three words are brought together and sorted, which puts equal
phrases of every length side by side: their counts are summed in one go. So what a slice asks
for stays the same, however many phrases turn out to be frequent. No phrase is missed, as all
words and pairs of a frequent phrase are frequent.

ASCII letters are compared in lower case. Marks and line ends split a text into pieces that
no phrase crosses; words are what spaces and tabs separate in a piece. Everything is counted
apart for each language. A null language is ``und``; null texts are empty and empty texts
have no words; rows that are repeated count as often as they occur. An empty table, or one
without frequent phrases, gives an empty result. Other columns are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.llm.parts import map_parts, part_numbers, with_answers
from starlens.llm.tables import read, stage
from starlens.llm.text import slices
from starlens.session import partitions_for

LEAST_COUNT = 100
LONGEST = 5
TOP = 2000
CONTAINED_PERCENT = 100  # a phrase is dropped if a longer one has this share of its occurrences
NO_LANGUAGE = "und"

PART_BYTES = 1 << 24
TILE_BITS = 10  # a tile has 1024 x 1024 cells
DENSE_SHARE = 8  # a tile is dense from one pair in so many cells

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD, SPACE, PIECE_END = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[32, 9]] = SPACE
_KIND[list(PIECE_ENDS)] = PIECE_END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

WORD_PARTS = ("part bigint, lang string, size bigint, total bigint, letters bigint, words binary, counts binary, "
              "length bigint, slots binary")
WORD_BLOCKS = ("part bigint, lang string, bucket bigint, size bigint, letters bigint, words binary, counts binary, "
               "places binary")
NUMBERS = "part bigint, size bigint, places binary, ids binary, lang string, key string, id bigint, n bigint"
PAIRS = "part bigint, bucket bigint, size bigint, words binary, counts binary"
MARKS = "part bigint, bucket bigint, marks binary"
RUNS = "bucket int, runs bigint, words binary, counts binary"
PHRASES = "id array<int>, n bigint"


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of the texts, their counts, and the texts as slots.

    A slot holds a word's number, from 1, in order of the texts; 0 stands between pieces.
    """
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    kind = _KIND[data]
    inside = kind == WORD
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.int32)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = _LOWER[data[inside]]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    encoded = words.dictionary_encode()
    number = np.asarray(encoded.indices)
    piece = np.cumsum(kind == PIECE_END, dtype=np.int32)[starts]
    slots = np.zeros(len(starts) + np.count_nonzero(np.diff(piece)), np.int32)
    slots[np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=piece[0]) != 0)] = number + 1
    return encoded.dictionary.cast(pa.string()), np.bincount(number, minlength=len(encoded.dictionary)), slots


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**31, compressed: all their first bytes, then all second ones and so on, as
    most numbers are small."""
    return pa.compress(np.ascontiguousarray(_bytes(numbers).T), codec="zstd", asbytes=True)


def _bytes(numbers: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(numbers, np.int32).reshape(-1, 1).view(np.uint8)


def unpacked(data: pa.BinaryScalar, size: int) -> np.ndarray:
    """``size`` numbers from what ``packed`` made of them."""
    held = pa.decompress(data.as_buffer(), 4 * size, "zstd")
    return np.ascontiguousarray(np.frombuffer(held, np.uint8).reshape(4, size).T).view(np.int32).ravel()


def packed_words(words: pa.Array) -> tuple[int, bytes]:
    """Words as lines of one text: its length in bytes, and the text compressed."""
    text = pc.binary_join(_as_list(words), "\n")[0].as_buffer()
    return text.size, pa.compress(text, codec="zstd", asbytes=True)


def unpacked_words(data: pa.BinaryScalar, letters: int) -> pa.Array:
    """The words, at least one, from what ``packed_words`` made of them."""
    ends = pa.py_buffer(np.array([0, letters], np.int32))
    text = pa.StringArray.from_buffers(1, ends, pa.decompress(data.as_buffer(), letters, "zstd"))
    return pc.split_pattern(text, "\n").flatten()


def word_parts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """The documents as parts of one language each, with their distinct words and these words' counts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, waiting, size = part_numbers(), {}, 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, texts in waiting.items():
                words, counts, slots = split_words(texts)
                letters, text = packed_words(words)
                yield pa.RecordBatch.from_pydict({
                    "part": [next(numbers)], "lang": [lang], "size": [len(words)], "total": [int(counts.sum())],
                    "letters": [letters], "words": pa.array([text], pa.binary()),
                    "counts": pa.array([packed(counts)], pa.binary()),
                    "length": [len(slots)], "slots": pa.array([packed(slots)], pa.binary())})

        for batch in batches:
            for part in slices(batch, "text"):
                for lang in pc.unique(part.column("lang")).to_pylist():
                    own = part.column("text").filter(pc.equal(part.column("lang"), lang))
                    waiting.setdefault(lang, []).extend(own.cast(pa.binary()).to_pylist())
                size += part.column("text").nbytes
                if size >= PART_BYTES:
                    yield from flush()
                    waiting, size = {}, 0
        yield from flush()

    return docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"),
                       F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(cut, WORD_PARTS)


def _as_list(values: pa.Array) -> pa.ListArray:
    """An array as the only row of a list column."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def in_buckets(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket in use and the places of what was dealt to it."""
    order = np.argsort(bucket, kind="stable")
    filled, starts = np.unique(bucket[order], return_index=True)
    return zip(filled.tolist(), np.split(order, starts[1:]))


def number_words(parts: DataFrame, buckets: int, least: int) -> DataFrame:
    """Numbers, from 1, for the words that occur ``least`` times or more in a language.

    Rows with a ``part`` answer a block of its words: ``places`` holds the steps from one word's
    place in the part to the next, ``ids`` their numbers, 0 for rare words. Rows without one hold
    a frequent word each.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)):
            words = unpacked_words(part.column("words")[0], part.column("letters")[0].as_py())
            counts = unpacked(part.column("counts")[0], len(words))
            hashed = hash_array(words.cast(pa.binary()).to_numpy(zero_copy_only=False), categorize=False)
            blocks = []
            for bucket, places in in_buckets(hashed % np.uint64(buckets)):
                letters, text = packed_words(words.take(pa.array(places)))
                blocks.append({"part": part.column("part")[0].as_py(), "lang": part.column("lang")[0].as_py(),
                               "bucket": bucket, "size": len(places), "letters": letters, "words": text,
                               "counts": packed(counts[places]), "places": packed(np.diff(places, prepend=0))})
            yield pa.RecordBatch.from_pylist(blocks)

    def number(bucket: pa.Table) -> pa.Table:
        sizes = bucket.column("size").to_pylist()
        words = pa.concat_arrays([unpacked_words(own, letters) for own, letters in
                                  zip(bucket.column("words"), bucket.column("letters").to_pylist())]).dictionary_encode()
        counts = np.concatenate([unpacked(own, size) for own, size in zip(bucket.column("counts"), sizes)])
        langs = bucket.column("lang").combine_chunks().dictionary_encode()
        distinct = len(words.dictionary)
        keys = np.repeat(np.asarray(langs.indices, np.int64), sizes) * distinct + np.asarray(words.indices)
        keys, place = np.unique(keys, return_inverse=True)
        totals = np.bincount(place, counts).astype(np.int64)
        kept = np.argsort(-totals, kind="stable")[:np.count_nonzero(totals >= least)]
        ids = np.zeros(len(keys), np.int64)
        # Buckets hold about as many words each, so their numbers taken in turn follow frequency.
        ids[kept] = np.arange(len(kept)) * buckets + bucket.column("bucket")[0].as_py() + 1
        answers = np.split(ids[place], np.cumsum(sizes)[:-1])
        frequent = pa.table({"lang": langs.dictionary.take(pa.array(keys[kept] // distinct)),
                             "key": words.dictionary.take(pa.array(keys[kept] % distinct)),
                             "id": ids[kept], "n": totals[kept]})
        blocks = bucket.select(["part", "size", "places"]).append_column("ids", pa.array(map(packed, answers), pa.binary()))
        return pa.concat_tables([blocks, frequent], promote_options="default")

    asked = parts.where("size > 0").select("part", "lang", "letters", "words", "counts")
    return asked.mapInArrow(deal, WORD_BLOCKS).groupBy("bucket").applyInArrow(number, NUMBERS)


def numbered_text(part: pa.Table) -> np.ndarray:
    """The slots of an answered part with the numbers of frequent words, and 0 elsewhere."""
    answers = part.column("answers")[0]
    ids = np.zeros(part.column("size")[0].as_py() + 1, np.int64)
    if answers.is_valid:
        blocks = answers.values
        for held, places, own in zip(blocks.field("size").to_pylist(), blocks.field("places"), blocks.field("ids")):
            ids[np.cumsum(unpacked(places, held)) + 1] = unpacked(own, held)
    return ids[unpacked(part.column("slots")[0], part.column("length")[0].as_py())]


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of frequency-ranked numbers, their counts, and each pair's place among them."""
    cells, mask = 1 << 2 * TILE_BITS, (1 << TILE_BITS) - 1
    place = np.zeros(len(left), np.int32)
    keys, counts, found = [], [], 0
    row, column = left >> TILE_BITS, right >> TILE_BITS
    # Dense tiles lie where both numbers are small, so their populations have direct addresses too.
    side = 64
    near = (row < side) & (column < side)
    tile = np.where(near, row * side + column, side * side)
    crowd = np.bincount(tile, minlength=side * side + 1)[:-1]
    for dense in np.flatnonzero(crowd * DENSE_SHARE >= cells):
        here = np.flatnonzero(tile == dense)
        cell = (left[here] & mask) << TILE_BITS | (right[here] & mask)
        held = np.bincount(cell, minlength=cells)
        full = np.flatnonzero(held)
        number = np.zeros(cells, np.int32)
        number[full] = np.arange(found, found + len(full))
        place[here] = number[cell]
        keys.append((dense // side << TILE_BITS | full >> TILE_BITS) << 32 | (dense % side << TILE_BITS | full & mask))
        counts.append(held[full])
        found += len(full)
        tile[here] = -1
    sparse = np.flatnonzero(tile >= 0)
    pairs, inverse, held = np.unique(left[sparse] << 32 | right[sparse], return_inverse=True, return_counts=True)
    place[sparse] = inverse + found
    return np.concatenate([*keys, pairs]), np.concatenate([*counts, held]), place


def distinct_runs(ids: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of a sequence, one column each with zeros at its end, and their counts.

    Every pair of neighbours is a run of its own. Where a third word follows, the run of up to
    ``longest`` words from there is another.
    """
    first = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    pairs, counts, place = count_pairs(ids[first], ids[first + 1])
    words = np.zeros((longest, len(pairs)), np.int32)
    words[0], words[1] = pairs >> 32, pairs & (1 << 32) - 1
    ids = np.append(ids, np.zeros(longest, ids.dtype))
    goes_on = ids[first + 2] > 0
    if longest == 2 or not goes_on.any():
        return words, counts
    first, place = first[goes_on], place[goes_on]
    rest = [ids[first + 2]]
    for step in range(3, longest):
        rest.append(np.where(rest[-1] > 0, ids[first + step], 0))
    runs = np.array([place, *rest], np.int32)
    runs = runs[:, np.lexsort(runs[::-1])]
    new = np.flatnonzero(np.append(True, (runs[:, 1:] != runs[:, :-1]).any(0)))
    runs = runs[:, new]
    longer = np.concatenate([words[:2, runs[0]], runs[1:]])
    return np.concatenate([words, longer], 1), np.concatenate([counts, np.diff(new, append=len(first))])


def deal_runs(words: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket for each run, the same for all that begin with the same three words."""
    mixed = np.zeros(words.shape[1], np.uint64)
    for column in words[:3]:
        mixed = (mixed ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed % np.uint64(buckets)).astype(np.int32)


def neighbours(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where pairs of neighbours begin, each one's place among the distinct pairs, and these with their counts."""
    first = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    pairs, counts, place = count_pairs(ids[first], ids[first + 1])
    return first, place, np.array([pairs >> 32, pairs & (1 << 32) - 1]), counts


def mark_pairs(parts: DataFrame, buckets: int, least: int) -> DataFrame:
    """Answered ``parts`` with ``marks``: for each bucket, a bit for each distinct pair of the part
    dealt to it, which is set if the pair occurs ``least`` times or more in all parts."""
    def pairs(part: pa.Table) -> pa.Table:
        _, _, words, counts = neighbours(numbered_text(part))
        dealt = list(in_buckets(deal_runs(words, buckets)))
        return pa.table({"part": pa.array([part.column("part")[0].as_py()] * len(dealt), pa.int64()),
                         "bucket": pa.array([bucket for bucket, _ in dealt], pa.int64()),
                         "size": pa.array([len(own) for _, own in dealt], pa.int64()),
                         "words": pa.array([packed(words[:, own]) for _, own in dealt], pa.binary()),
                         "counts": pa.array([packed(counts[own]) for _, own in dealt], pa.binary())})

    def mark(bucket: pa.Table) -> pa.Table:
        sizes = bucket.column("size").to_pylist()
        words = [unpacked(own, 2 * size).reshape(2, size) for own, size in zip(bucket.column("words"), sizes)]
        counts = [unpacked(own, size) for own, size in zip(bucket.column("counts"), sizes)]
        left, right = np.concatenate(words, 1).astype(np.int64)
        _, place = np.unique(left << 32 | right, return_inverse=True)
        frequent = (np.bincount(place, np.concatenate(counts)) >= least)[place]
        marks = [np.packbits(own).tobytes() for own in np.split(frequent, np.cumsum(sizes)[:-1])]
        return bucket.select(["part", "bucket"]).append_column("marks", pa.array(marks, pa.binary()))

    marks = (map_parts(parts, pairs, PAIRS).groupBy("bucket").applyInArrow(mark, MARKS)
             .groupBy("part").agg(F.collect_list(F.struct("bucket", "marks")).alias("marks")))
    return parts.join(marks, "part", "left")


def cut_at_rare_pairs(ids: np.ndarray, marks: pa.ListScalar, buckets: int) -> np.ndarray:
    """The sequence with a 0 between neighbours whose pair isn't marked as frequent."""
    first, place, words, _ = neighbours(ids)
    if not len(first):
        return ids
    held = dict(zip(marks.values.field("bucket").to_pylist(), marks.values.field("marks")))
    frequent = np.zeros(words.shape[1], bool)
    for bucket, own in in_buckets(deal_runs(words, buckets)):
        frequent[own] = np.unpackbits(np.frombuffer(held[bucket].as_buffer(), np.uint8), count=len(own))
    return np.insert(ids, first[~frequent[place]] + 1, 0)


def count_phrases(words: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 2, the phrases that occur ``least`` times or more, one a row, and their counts.

    All runs that begin with the same three words have to be among ``words``.
    """
    order = np.lexsort(words[::-1])
    words, counts = words[:, order], counts[order]
    new = np.arange(words.shape[1]) == 0
    new[1:] |= words[0, 1:] != words[0, :-1]
    for length in range(2, len(words) + 1):
        new[1:] |= words[length - 1, 1:] != words[length - 1, :-1]
        # Pairs have runs of their own, as the longer runs of a pair are in many places.
        counted = words[length - 1] > 0 if length > 2 else ~words[2:].any(0)
        starts = np.flatnonzero(new)
        totals = np.add.reduceat(np.where(counted, counts, 0), starts)
        enough = totals >= least
        yield words[:length, starts[enough]].T, totals[enough]


def frequent_phrases(parts: DataFrame, buckets: int, least: int, longest: int) -> DataFrame:
    """Phrases of 2 to ``longest`` numbered words of ``parts`` that occur ``least`` times or more.

    ``id`` holds the numbers of a phrase's words.
    """
    def runs(part: pa.Table) -> pa.Table:
        ids = cut_at_rare_pairs(numbered_text(part), part.column("marks")[0], buckets)
        words, counts = distinct_runs(ids, longest)
        dealt = list(in_buckets(deal_runs(words, buckets)))
        return pa.table({"bucket": pa.array([bucket for bucket, _ in dealt], pa.int32()),
                         "runs": pa.array([len(own) for _, own in dealt], pa.int64()),
                         "words": pa.array([packed(words[:, own]) for _, own in dealt], pa.binary()),
                         "counts": pa.array([packed(counts[own]) for _, own in dealt], pa.binary())})

    def count(bucket: pa.Table) -> pa.Table:
        sizes = bucket.column("runs").to_pylist()
        words = [unpacked(own, longest * size).reshape(longest, size) for own, size in zip(bucket.column("words"), sizes)]
        counts = [unpacked(own, size) for own, size in zip(bucket.column("counts"), sizes)]
        found = [pa.table({"id": pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * ids.shape[1], ids.ravel()),
                           "n": n})
                 for ids, n in count_phrases(np.concatenate(words, 1), np.concatenate(counts).astype(np.int64), least)]
        return pa.concat_tables(found)

    return map_parts(mark_pairs(parts, buckets, least), runs, RUNS).groupBy("bucket").applyInArrow(count, PHRASES)


def longer_phrases(phrases: DataFrame, shorter: DataFrame) -> DataFrame:
    """``phrases`` with their texts and counts, from the phrases one word shorter at their two ends.

    ``heads`` and ``tails`` hold how often the first and last 1, 2, ... words occur.
    """
    left = shorter.select("lang", F.col("id").alias("left"), F.col("phrase").alias("begin"), "heads")
    right = shorter.select(F.col("id").alias("right"), F.substring_index("phrase", " ", -1).alias("end"), "tails")
    shared = F.size("id") - 1
    return (phrases.withColumn("left", F.slice("id", 1, shared)).withColumn("right", F.slice("id", 2, shared))
            .join(left, "left").join(right, "right")
            .select("lang", "id", "n", "left", "right", F.concat_ws(" ", "begin", "end").alias("phrase"),
                    F.array_append("heads", F.col("n")).alias("heads"), F.array_append("tails", F.col("n")).alias("tails")))


def drop_contained(phrases: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """Phrases without a longer one that has ``percent`` of their occurrences.

    Phrases one word longer suffice: each holds at least as many occurrences as those longer still.
    """
    inside = (longer.select(F.explode(F.array("left", "right")).alias("id"), "n")
              .groupBy("id").agg(F.max("n").alias("most")))
    open_ = F.col("most").isNull() | (F.col("most") * 100 < F.col("n") * percent)
    return phrases.join(inside, "id", "left").where(open_)


def lowest_cut(words: int) -> Column:
    """The cut of a phrase of ``words`` words with the lowest score, as a struct.

    The score is ``1000 * a * n / (l * r)`` without its fraction. Decimals of 38 digits
    hold the products exactly for counts below 10**15.
    """
    def whole(count: Column) -> Column:
        return count.cast("decimal(15,0)")

    total = F.lit(1000).cast("decimal(4,0)") * whole(F.col("n")) * whole(F.col("total"))
    cuts = []
    for first in range(1, words):
        l, r = F.col("heads")[first - 1], F.col("tails")[words - first - 1]
        score = F.call_function("div", total, whole(l) * whole(r))
        cuts.append(F.struct(score.alias("score"), F.lit(first).alias("first"), l.alias("l"), r.alias("r")))
    return F.array_min(F.array(*cuts)) if len(cuts) > 1 else cuts[0]


def mine_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP,
                 contained_percent: int = CONTAINED_PERCENT, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, best score first.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the
    two sides of its lowest-scoring cut, the language's words ``n`` and the ``score``.
    """
    parts = stage(word_parts(docs, text_col, lang_col), "collocation-words")
    sizes = stage(parts.groupBy("lang").agg(F.sum("total").alias("total")), "collocation-totals")
    buckets = partitions_for(docs.sparkSession, parts.agg(F.sum("size")).first()[0] or 0)
    numbers = stage(number_words(parts, buckets, least), "collocation-numbers")
    frequent = numbers.where(F.col("part").isNull()).select("lang", "key", "id", "n")
    buckets = partitions_for(docs.sparkSession, frequent.agg(F.sum("n")).first()[0] or 0)
    # A part asks under its own number, and each block of its words is one answer.
    answered = with_answers(parts.select("part", "size", "length", "slots", F.array("part").alias("keys")),
                            numbers.where(F.col("part").isNotNull())
                            .select(F.col("part").alias("key"), "size", "places", "ids"))
    found = stage(frequent_phrases(answered, buckets, least, longest), "collocation-runs")
    phrases = [frequent.select("lang", F.array(F.col("id").cast("int")).alias("id"), "n", F.col("key").alias("phrase"),
                               F.array("n").alias("heads"), F.array("n").alias("tails"))]
    for words in range(2, longest + 1):
        phrases.append(stage(longer_phrases(found.where(F.size("id") == words), phrases[-1]), "collocation-phrases"))
    scored = None
    for words in range(2, longest + 1):
        found = phrases[words - 1]
        if words < longest:
            found = drop_contained(found, phrases[words], contained_percent)
        found = found.join(sizes, "lang").select("lang", "phrase", F.col("n").alias("a"), F.col("total").alias("n"),
                                                 lowest_cut(words).alias("cut"))
        scored = found if scored is None else scored.unionByName(found)
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of the whole ``documents`` table of ``folder``."""
    return mine_phrases(read(spark, folder, "documents"))
