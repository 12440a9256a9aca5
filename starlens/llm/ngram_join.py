"""N-gram Jaccard join by vertical partitioning.

A text's set holds its distinct word n-grams, ASCII letters in lower case. Two texts link
when the share of common n-grams in all of theirs reaches a threshold, and linked texts
form groups.

All n-grams have one global order, rare ones first. It is cut into fragments by hash, and
every set is cut along with it. Each fragment is looked at on its own:

1. A fragment counts how many sets hold each of its n-grams. One that a single set holds
   can never be common, so only the rest goes on; summed over the fragments it bounds what
   a set can share, and sets that can't reach the threshold with anyone are done.
2. Of two sets above the threshold, both hold a common n-gram among their first few in the
   global order. Sets that meet there, and whose sizes and positions allow it, are
   candidates. First each set only meets the earliest one that holds the n-gram, a star
   instead of all pairs; then sets that are still in different groups meet, by size.
3. For a candidate pair the overlap is counted fragment by fragment and summed: exactly.

Texts with equal sets are one class from the start, and all work is done per class. Sets
are compared by 54 or more bits of hash an n-gram.

Null texts are empty. A text without words has an empty set and links with none; one with
fewer than n words has their sequence as its only member. Rows that share an id are
documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.tables import read, stage
from starlens.llm.text import byte_view, mix, prefix_hashes, slices, span_hashes, words
from starlens.operators.clusters import connected_components

WORDS = 4
PERCENT = 85
FRAGMENT_NGRAMS = 4_000_000
HASH_BITS = 48
RARITY_BITS = 5


def ngram_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of all texts, ascending within a text, and where each text's start."""
    data, texts = byte_view(column)
    starts, ends, first = words(data, texts)
    word = span_hashes(prefix_hashes(data, fold_case=True), starts, ends)
    owner = np.repeat(np.arange(len(column)), np.diff(first))
    factor = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    full = max(len(word) - size + 1, 0)
    grams = np.zeros(full, np.uint64)
    for i in range(size):
        grams += word[i: i + full] * factor[i]
    inside = owner[:full] == owner[size - 1: size - 1 + full]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    whole = [(word[first[t]: first[t + 1]] * factor[: first[t + 1] - first[t]]).sum(dtype=np.uint64)
             + np.uint64(first[t + 1] - first[t]) for t in short]
    grams = mix(np.concatenate([grams[inside], np.array(whole, np.uint64)]))
    owner = np.concatenate([owner[:full][inside], short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(column) + 1))


def set_classes(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A signed 64-bit name for each set, equal for equal sets only."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def document_sets(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n`` (the set's size) and ``class`` of every row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, first = ngram_sets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(first)), pa.array(set_classes(grams, first))],
                    ["id", "n", "class"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"id {kind}, n bigint, class bigint")


def fragment_sets(docs: DataFrame, size: int, bits: int, text_col: str) -> DataFrame:
    """The sets cut into ``2 ** bits`` fragments: for a batch of texts, one row a fragment.

    ``classes``, ``sizes`` (of the whole sets) and ``counts`` say whose n-grams follow each
    other in ``low`` and ``high``, the next 32 and 16 bits of their hashes.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                grams, first = ngram_sets(part.column("text"), size)
                if not len(grams):
                    continue
                classes = set_classes(grams, first)
                owner = np.repeat(np.arange(len(classes)), np.diff(first))
                fragment = (grams >> np.uint64(64 - 16)).astype(np.uint16) >> np.uint16(16 - bits)
                order = np.argsort(fragment, kind="stable")
                fragment, owner, grams = fragment[order], owner[order], grams[order]
                rest = (grams >> np.uint64(64 - HASH_BITS - bits)) & np.uint64((1 << HASH_BITS) - 1)
                low, high = rest.astype(np.uint32), (rest >> np.uint64(32)).astype(np.uint16)
                run = np.flatnonzero(np.concatenate([[True], (fragment[1:] != fragment[:-1]) | (owner[1:] != owner[:-1])]))
                counts = np.diff(np.append(run, len(owner))).astype(np.int32)
                own_classes, sizes = classes[owner[run]], np.diff(first)[owner[run]].astype(np.int32)
                there = np.unique(fragment)
                rows = [(int(f), *(int(x) for x in np.searchsorted(fragment, [f, f + 1])),
                         *(int(x) for x in np.searchsorted(fragment[run], [f, f + 1]))) for f in there.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r[0] for r in rows], pa.int32()),
                    pa.array([own_classes[r[3]: r[4]].tobytes() for r in rows], pa.binary()),
                    pa.array([sizes[r[3]: r[4]].tobytes() for r in rows], pa.binary()),
                    pa.array([counts[r[3]: r[4]].tobytes() for r in rows], pa.binary()),
                    pa.array([low[r[1]: r[2]].tobytes() for r in rows], pa.binary()),
                    pa.array([high[r[1]: r[2]].tobytes() for r in rows], pa.binary())],
                    ["fragment", "classes", "sizes", "counts", "low", "high"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(
        cut, "fragment int, classes binary, sizes binary, counts binary, low binary, high binary")


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """The packed numbers of all rows of a binary column."""
    return np.frombuffer(b"".join(x.as_py() for x in table.column(name)), kind)


def _changes(*values: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    new = np.zeros(len(values[0]), bool)
    new[:1] = True
    for column in values:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def shared_ngrams(fragment: pa.Table, bits: int) -> pa.Table:
    """The n-grams of one fragment that more than one set holds, packed by group of sets.

    A key is the n-gram's place in the global order: how many sets hold it, on a
    logarithmic scale, then its hash.
    """
    classes, sizes, counts = (_joined(fragment, name, kind) for name, kind in (
        ("classes", np.int64), ("sizes", np.int32), ("counts", np.int32)))
    grams = _joined(fragment, "low", np.uint32).astype(np.uint64)
    grams |= _joined(fragment, "high", np.uint16).astype(np.uint64) << np.uint64(32)
    once = np.zeros(len(classes), bool)
    once[np.unique(classes, return_index=True)[1]] = True
    grams, owner = grams[np.repeat(once, counts)], np.repeat(np.flatnonzero(once), counts[once])
    order = np.argsort(grams)
    grams, owner = grams[order], owner[order]
    begin = _changes(grams)
    held = np.diff(np.append(begin, len(grams)))
    held = np.repeat(held, held)
    common = held > 1
    number = np.uint64(fragment.column("fragment")[0].as_py())
    level = np.minimum(2 * np.log2(held[common]), 2**RARITY_BITS - 1).astype(np.uint64)
    hash_bits = np.uint64(63 - RARITY_BITS)
    place = (number << np.uint64(HASH_BITS) | grams[common]) & ((np.uint64(1) << hash_bits) - np.uint64(1))
    keys, owner = (level << hash_bits | place).view(np.int64), owner[common]
    group = (classes[owner].view(np.uint64) >> np.uint64(48)).astype(np.int64) >> (16 - bits)
    order = np.lexsort((owner, group))
    keys, owner, group = keys[order], owner[order], group[order]
    ends = np.append(_changes(group), len(group))
    return pa.table({
        "group": pa.array(group[ends[:-1]].astype(np.int32)),
        "fragment": pa.array(np.full(len(ends) - 1, number, np.int32)),
        **{name: pa.array([values[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary())
           for name, values in (("classes", classes[owner]), ("sizes", sizes[owner]), ("keys", keys))}})


def promising_sets(group: pa.Table, percent: int) -> pa.Table:
    """Sets whose shared n-grams, summed over all fragments, can reach the threshold."""
    classes, sizes, keys = (_joined(group, name, kind) for name, kind in (
        ("classes", np.int64), ("sizes", np.int32), ("keys", np.int64)))
    fragment = np.repeat(np.asarray(group.column("fragment")), [len(x.as_py()) // 8 for x in group.column("classes")])
    order = np.lexsort((keys, fragment, classes))
    classes, sizes, keys, fragment = classes[order], sizes[order], keys[order], fragment[order]
    begin = _changes(classes)
    shared = np.diff(np.append(begin, len(classes)))
    good = np.repeat(shared * 100 >= sizes[begin].astype(np.int64) * percent, shared)
    classes, sizes, keys, fragment = classes[good], sizes[good], keys[good], fragment[good]
    begin, parts = _changes(classes), _changes(classes, fragment)
    offsets = lambda starts, end: pa.array(np.append(starts, end).astype(np.int32))
    lists = pa.ListArray.from_arrays(offsets(parts, len(keys)), pa.array(keys))
    return pa.table({
        "class": pa.array(classes[begin]), "n": pa.array(sizes[begin].astype(np.int64)),
        "keys": pa.ListArray.from_arrays(offsets(begin, len(keys)), pa.array(keys[np.lexsort((keys, classes))])),
        "parts": pa.MapArray.from_arrays(offsets(np.searchsorted(parts, begin), len(parts)),
                                         pa.array(fragment[parts]), lists)})


def _least_overlap(n: Column, percent: int) -> Column:
    """What a set of ``n`` must share with any partner at least."""
    return F.ceil(n * percent / 100)


def count_overlaps(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that reach the threshold, overlaps summed over fragments."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("class").alias(name), F.col("n").alias(f"n_{name}"), F.col("parts").alias(f"parts_{name}"))

    both = pairs.join(side("b"), "b").join(side("a"), "a")
    partial = F.transform(F.map_keys("parts_a"), lambda fragment: F.coalesce(F.size(F.array_intersect(
        F.try_element_at("parts_a", fragment), F.try_element_at("parts_b", fragment))), F.lit(0)))
    overlap = F.aggregate(partial, F.lit(0), lambda total, part: total + F.greatest(part, F.lit(0)))
    counted = both.select("a", "b", "n_a", "n_b", overlap.alias("overlap"))
    return counted.where(F.col("overlap") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("overlap")) * percent).select("a", "b")


def size_band(n: Column) -> Column:
    """Sizes on a logarithmic scale, one per cent a band; small sizes have bands of their own."""
    return F.floor(F.ln(n) / F.lit(np.log(1.01))).cast("int")


def head_entries(sets: DataFrame, percent: int) -> DataFrame:
    """The first n-grams of each set, of which partners above the threshold share one.

    A partner met at an entry shares at most the ``left`` n-grams from there on, so it has
    between ``least`` and ``most`` n-grams.
    """
    alone = F.col("n") - F.size("keys")
    head = F.slice("keys", F.lit(1), (F.col("n") - _least_overlap(F.col("n"), percent) + 1 - alone).cast("int"))
    entries = sets.select("class", "n", alone.alias("alone"), F.posexplode(head).alias("place", "key")).select(
        "key", "class", "n", (F.col("n") - F.col("alone") - F.col("place")).alias("left"))
    return entries.withColumns({
        "least": _least_overlap(F.col("n"), percent),
        "most": F.floor(F.col("left") * (100 + percent) / percent) - F.col("n")})


def _candidates(x: DataFrame, y: DataFrame, on: list[str], differ: str) -> DataFrame:
    """Pairs ``a``, ``b`` of entries that meet on ``on`` and allow each other's sizes."""
    fits = F.col("y.n").between(F.col("x.least"), F.col("x.most")) & F.col("x.n").between(F.col("y.least"), F.col("y.most"))
    return (x.alias("x").join(y.alias("y"), on).where((F.col(f"x.{differ}") != F.col(f"y.{differ}")) & fits)
            .select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")).distinct())


def pairs_between_groups(entries: DataFrame, heads: DataFrame, groups: DataFrame) -> DataFrame:
    """Candidates among sets that share an n-gram but not a group.

    Sets outside the group of an n-gram's first set meet the sets of other groups that hold
    it. They meet by n-gram and size band, and only in bands that allow a link: pages made
    from one template, all of one size and each with too many words of its own, never meet.
    """
    grouped = entries.join(groups, "class", "left").withColumns({
        "component": F.coalesce("component", "class"), "band": size_band(F.col("n"))})
    main = (heads.join(groups, "class", "left")
            .select("key", F.coalesce("component", "class").alias("main"), "smallest", "largest"))
    low, high = F.greatest("least", "smallest"), F.least("most", "largest")
    others = grouped.drop("band").join(main, "key").where((F.col("component") != F.col("main")) & (low <= high))
    others = others.withColumn("band", F.explode(F.sequence(size_band(low), size_band(high))))
    return _candidates(others, grouped, ["key", "band"], "component")


def link_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between classes that join all sets above the threshold into their groups.

    ``sets`` has ``class``, ``n``, ``keys`` (shared n-grams in the global order) and ``parts``.
    """
    entries = head_entries(sets, percent)
    heads = entries.groupBy("key").agg(
        F.max(F.struct("left", "class", "n", "least", "most")).alias("first"), F.count(F.lit(1)).alias("held"),
        F.min("n").alias("smallest"), F.max("n").alias("largest"))
    heads = heads.where("held > 1").select("key", "first.*", "smallest", "largest")
    links = stage(count_overlaps(_candidates(entries, heads, ["key"], "class"), sets, percent), "ngram-links")
    groups = connected_components(links.toDF("src", "dst")).withColumnRenamed("vertex", "class")
    return links.unionByName(count_overlaps(pairs_between_groups(entries, heads, groups), sets, percent))


def join_similar(docs: DataFrame, size: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id of its group."""
    members = stage(document_sets(docs, size, id_col, text_col), "ngram-members")
    ngrams = members.agg(F.sum("n")).first()[0] or 0
    bits = min(16, max(0, int(np.ceil(np.log2(max(ngrams / FRAGMENT_NGRAMS, 1))))))
    shared = fragment_sets(docs, size, bits, text_col).groupBy("fragment").applyInArrow(
        lambda fragment: shared_ngrams(fragment, bits),
        "group int, fragment int, classes binary, sizes binary, keys binary")
    sets = shared.groupBy("group").applyInArrow(
        lambda group: promising_sets(group, percent),
        "class bigint, n bigint, keys array<bigint>, parts map<int, array<bigint>>")
    links = link_sets(stage(sets, "ngram-sets"), percent)
    groups = connected_components(stage(links, "ngram-links").toDF("src", "dst"))
    grouped = members.join(groups, (members["class"] == groups["vertex"]) & (members["n"] > 0), "left").withColumn(
        "component", F.coalesce("component", "class"))
    smallest = grouped.where("n > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    return (grouped.join(smallest, "component", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id")))


def drop_similar(docs: DataFrame, size: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id, columns unchanged."""
    found = join_similar(docs, size, percent, id_col, text_col)
    losers = found.where(~F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("__loser")).distinct()
    return docs.join(losers, docs[id_col] == losers["__loser"], "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar texts in the whole ``documents`` table of ``folder``."""
    return join_similar(read(spark, folder, "documents"))
