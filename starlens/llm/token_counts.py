"""Edit-aware token counts: a segment tree of pre-token spans for each document.

A text is cut into leaves of about ``LEAF_CHARS`` characters, only where the tokenizer
starts a new pre-token whatever follows: before a single space between two characters
that are not white space. The tokens of a text are then exactly the sum over its leaves.
The tree keeps the leaves' lengths and the sums of its subtrees. When a text is edited,
only the leaves that the edit touches are encoded again, with a neighbour where the edit
could move a pre-token over the leaf's border, and the sums above them are updated.

Null texts are empty and have one empty leaf. Edits are given in code points of the old
text; a null or empty list of edits leaves the count as it is.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.text import slices

LEAF_CHARS = 512
# How byte-level BPE splits a text into pre-tokens: contractions, words, numbers, other marks, white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BORDER = re.compile(r"(?<=\S) (?=\S)")

Encoder = Callable[[str], int]


def read_ranks(path: str) -> bytes:
    """The content of a rank file, to be sent to the tasks (about 1 MB)."""
    with open(path, "rb") as file:
        return file.read()


def token_counter(ranks: bytes) -> Encoder:
    """A function that counts the tokens of a text, special tokens read as ordinary text."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=table, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def cut_leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    """``text`` in leaves of at least ``size`` characters that are tokenized independently."""
    leaves, start = [], 0
    while border := _BORDER.search(text, start + size):
        leaves.append(text[start: border.start()])
        start = border.start()
    return [*leaves, text[start:]]


def build_sums(counts: list[int]) -> list[int]:
    """Subtree sums: node ``i`` has children ``2i`` and ``2i + 1``, the root is node 1."""
    n = len(counts)
    sums = [0] * n + counts
    for node in range(n - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def total(sums: list[int]) -> int:
    return sums[1]


def set_leaf(sums: list[int], leaf: int, count: int) -> None:
    """Change one leaf's count and the sums above it."""
    node = len(sums) // 2 + leaf
    change = count - sums[node]
    while node:
        sums[node] += change
        node //= 2


def recount(text: str, lengths: list[int], sums: list[int], edits: list[dict], count: Encoder) -> tuple[int, int]:
    """Tokens of the edited text, and how many characters had to be encoded again.

    ``edits`` has ``start``, ``removed`` (characters) and ``inserted`` (text), in order and
    without overlap. Updates ``sums``: an encoded region's tokens stand in its first leaf.
    """
    starts = [0]
    for length in lengths:
        starts.append(starts[-1] + length)
    regions: list[list] = []  # first leaf, last leaf, edits
    leaf = 0
    for edit in edits:
        while leaf + 1 < len(lengths) and starts[leaf + 1] <= edit["start"]:
            leaf += 1
        end, last = edit["start"] + edit["removed"], leaf
        while last + 1 < len(lengths) and starts[last + 1] <= end:
            last += 1
        # An edit at the head of a leaf can join it to the one before.
        first = leaf - 1 if leaf and edit["start"] <= starts[leaf] + 1 else leaf
        if regions and first <= regions[-1][1]:
            regions[-1][1] = max(last, regions[-1][1])
            regions[-1][2].append(edit)
        else:
            regions.append([first, last, [edit]])
    merged: list[list] = []
    for region in regions:
        if merged and region[0] <= merged[-1][1]:
            merged[-1] = [merged[-1][0], max(region[1], merged[-1][1]), merged[-1][2] + region[2]]
        else:
            merged.append(region)
    encoded = 0
    for i, (first, last, own) in enumerate(merged):
        parts, at = [], starts[first]
        for edit in own:
            parts += [text[at: edit["start"]], edit["inserted"]]
            at = edit["start"] + edit["removed"]
        fresh = "".join([*parts, text[at: starts[last + 1]]])
        # The next leaf starts with a space; it stays apart only from a character that is none.
        if last + 1 < len(lengths) and (not fresh or fresh[-1].isspace()):
            if i + 1 < len(merged) and merged[i + 1][0] == last + 1:
                merged[i + 1] = [first, merged[i + 1][1], own + merged[i + 1][2]]
                continue
            fresh += text[starts[last + 1]: starts[last + 2]]
            last += 1
        encoded += len(fresh)
        set_leaf(sums, first, count(fresh))
        for other in range(first + 1, last + 1):
            set_leaf(sums, other, 0)
    return total(sums), encoded


def build_trees(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                carry: tuple[str, ...] = ()) -> DataFrame:
    """``id``, ``text``, ``leaf_chars``, ``sums`` and ``n_tokens`` of every row, and the columns ``carry``."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(ranks)
        for batch in batches:
            for part in slices(batch, "text"):
                leaves = [cut_leaves(text or "") for text in part.column("text").to_pylist()]
                sums = [build_sums([count(leaf) for leaf in own]) for own in leaves]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([[len(leaf) for leaf in own] for own in leaves], pa.list_(pa.int32())),
                     pa.array(sums, pa.list_(pa.int64())), pa.array([total(s) for s in sums], pa.int64())],
                    [*part.schema.names, "leaf_chars", "sums", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *carry)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(build, f"{fields}, leaf_chars array<int>, sums array<bigint>, n_tokens bigint")


def recount_edited(trees: DataFrame, ranks: bytes, edits_col: str = "edits") -> DataFrame:
    """``id``, ``n_tokens``, ``n_tokens_edited`` and ``encoded_chars`` of every row of ``trees``.

    ``edits_col`` holds the row's edits as structs of ``start``, ``removed`` and ``inserted``.
    """
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(ranks)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [recount(text or "", lengths, sums, edits or [], count) for text, lengths, sums, edits in zip(
                    *(part.column(name).to_pylist() for name in ("text", "leaf_chars", "sums", "edits")))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("n_tokens"), pa.array([r[0] for r in rows], pa.int64()),
                     pa.array([r[1] for r in rows], pa.int64())],
                    ["id", "n_tokens", "n_tokens_edited", "encoded_chars"])

    rows = trees.select("id", "text", "leaf_chars", "sums", "n_tokens", F.col(edits_col).alias("edits"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(update, f"id {kind}, n_tokens bigint, n_tokens_edited bigint, encoded_chars bigint")


def default_ranks() -> str:
    """The rank file used when none is named, in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
