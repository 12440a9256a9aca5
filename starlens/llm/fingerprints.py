"""Document fingerprints: Merkle trees over pieces, paragraphs and sections.

A paragraph is a line with its line end, cut into pieces of a few words. A section is a
run of paragraphs. Pieces and sections end where the hash of their content says so, so an
edit changes only the branches it touches and later ones keep their boundaries.

The tree's digests have 128 bits: a paragraph's is made from its bytes, a section's from its
paragraphs' and the root from the sections', so equal roots mean equal texts. Pieces have
short digests, which tell how alike two texts are and walk down to their edits; a changed
paragraph goes unseen there with a chance of one in 2**30 a piece.

A fingerprint is the root in hexadecimal, then the digests of the pieces in base64. Two low
bits of these say whether a piece ends a paragraph or a section. Null texts are empty; an
empty text has a root and no pieces. Repeated rows get equal fingerprints, and an empty table
gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.text import byte_view, prefix_hashes, slices, span_hashes, words

WORDS_PER_PIECE = 6
PARAGRAPHS_PER_SECTION = 8
ROOT_CHARS = 32
ENDS_PARAGRAPH, ENDS_SECTION = 1, 2


def _leaves(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The short digests of the pieces of all texts, where each piece ends, and each text's first piece."""
    sums = prefix_hashes(data)
    starts, ends, _ = words(data, texts)
    cut = np.zeros(len(data) + 1, np.int8)
    cut[ends[span_hashes(sums, starts, ends) % np.uint64(WORDS_PER_PIECE) == 0]] = 1
    lines = np.flatnonzero(data == 10) + 1
    cut[lines] = 2
    cut[texts[1:][texts[1:] > texts[:-1]]] = 2
    stops = np.flatnonzero(cut)
    begins = np.concatenate([[0], stops[:-1]]) if len(stops) else stops
    leaf = (span_hashes(sums, begins, stops) >> np.uint64(34)).astype(np.uint32) << np.uint32(2)
    last = cut[stops] == 2
    leaf[last] |= ENDS_PARAGRAPH
    leaf[last & ((leaf >> np.uint32(2)) % PARAGRAPHS_PER_SECTION == 0)] |= ENDS_SECTION
    return leaf, stops, np.searchsorted(stops, texts, "right")


def branches(leaves: np.ndarray, flag: int) -> list[bytes]:
    """The leaves as one byte string for each paragraph or section."""
    stops = np.flatnonzero(leaves & flag) + 1
    if len(leaves) and (not len(stops) or stops[-1] < len(leaves)):
        stops = np.append(stops, len(leaves))
    raw, begin, out = leaves.tobytes(), 0, []
    for stop in stops.tolist():
        out.append(raw[4 * begin: 4 * stop])
        begin = stop
    return out


def _digest(children: bytes | memoryview) -> bytes:
    return hashlib.blake2b(children, digest_size=16).digest()


def root(text: memoryview, begin: int, leaves: np.ndarray, stops: np.ndarray) -> str:
    """Root digest of the text that begins at ``begin``: sections over paragraphs over bytes."""
    ends = np.flatnonzero(leaves & ENDS_PARAGRAPH)
    sections, paragraphs = [], []
    for stop, closes in zip(stops[ends].tolist(), (leaves[ends] & ENDS_SECTION).tolist()):
        paragraphs.append(_digest(text[begin:stop]))
        begin = stop
        if closes:
            sections.append(_digest(b"".join(paragraphs)))
            paragraphs = []
    if paragraphs:
        sections.append(_digest(b"".join(paragraphs)))
    return _digest(b"".join(sections)).hex()


def fingerprint_texts(column: pa.Array) -> list[str]:
    """The fingerprint of each text of a string column."""
    data, texts = byte_view(column)
    leaves, stops, first = _leaves(data, texts)
    out, text = [], memoryview(data)
    for start, begin, end in zip(texts.tolist(), first[:-1].tolist(), first[1:].tolist()):
        own = leaves[begin:end]
        out.append(root(text, start, own, stops[begin:end]) + base64.b64encode(own.tobytes()).decode())
    return out


def read_leaves(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint[ROOT_CHARS:]), np.uint32)


def likeness(a: str, b: str) -> float:
    """Share of leaves that two fingerprints have in common, 0 to 1; 1 for equal roots."""
    if a[:ROOT_CHARS] == b[:ROOT_CHARS]:
        return 1.0
    mine, other = read_leaves(a) >> np.uint32(2), read_leaves(b) >> np.uint32(2)
    if not len(mine) or not len(other):
        return 0.0
    (x, n), (y, m) = np.unique(mine, return_counts=True), np.unique(other, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return 2.0 * float(np.minimum(n[i], m[j]).sum()) / (len(mine) + len(other))


def changed_paragraphs(a: str, b: str) -> list[int]:
    """Numbers (from 0) of the paragraphs of ``a`` that ``b`` lacks.

    Sections that both have are passed over without looking at their paragraphs.
    """
    if a[:ROOT_CHARS] == b[:ROOT_CHARS]:
        return []
    theirs = Counter(branches(read_leaves(b), ENDS_SECTION))
    found, number, open_sections = [], 0, []
    for section in branches(read_leaves(a), ENDS_SECTION):
        paragraphs = branches(np.frombuffer(section, np.uint32), ENDS_PARAGRAPH)
        if theirs[section]:
            theirs[section] -= 1
        else:
            open_sections.append((number, paragraphs))
        number += len(paragraphs)
    left = Counter(p for s in theirs.elements() for p in branches(np.frombuffer(s, np.uint32), ENDS_PARAGRAPH))
    for start, paragraphs in open_sections:
        for i, paragraph in enumerate(paragraphs):
            if left[paragraph]:
                left[paragraph] -= 1
            else:
                found.append(start + i)
    return found


def fingerprint_pairs(docs: DataFrame, texts: Mapping[str, str], compare: Mapping[str, tuple[str, str]],
                      keep: list[str]) -> DataFrame:
    """Fingerprint several text columns of each row and compare the fingerprints.

    ``texts`` names the fingerprint column for each text column; ``compare`` names, for
    each likeness column, the two fingerprint columns it compares. The columns ``keep``
    pass through. Rows are handled where they are; nothing is shuffled.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, next(iter(texts))):
                prints = {out: fingerprint_texts(part.column(text)) for text, out in texts.items()}
                alike = {out: [likeness(x, y) for x, y in zip(prints[a], prints[b])]
                         for out, (a, b) in compare.items()}
                yield pa.RecordBatch.from_pydict(
                    {name: part.column(name) for name in keep}
                    | {name: pa.array(v, pa.string()) for name, v in prints.items()}
                    | {name: pa.array(v, pa.float64()) for name, v in alike.items()})

    rows = docs.select(*keep, *[F.col(name) for name in texts if name not in keep])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    fields += [f"`{name}` string" for name in texts.values()] + [f"`{name}` double" for name in compare]
    return rows.mapInArrow(work, ", ".join(fields))
