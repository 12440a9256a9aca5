"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over all pieces reads a text once. At each position its output
links name every piece that ends there, and each is tried as the last step of the best
segmentation up to that position (Viterbi). For a unigram model the best is the highest
sum of scores. A BPE model has no such sum: its segmentation is the only one in which
every two neighbouring pieces would stay apart if merged on their own, so a piece is
accepted where it follows the best segmentation before it in that sense. Both give the
ids of the reference implementation of the model format.

Texts are cut where no piece can reach across, before runs of spaces and around characters
without a piece, and the encodings of the parts are remembered within a task, about the last ``MEMORY`` of them.
Characters without a piece become byte pieces. Null texts are empty and have no ids. The
character U+2581 stands for a space in this format, so it is decoded as one.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.tables import read
from starlens.llm.text import slices

SPACE = "▁"
MEMORY = 300_000
ROWS = 64  # texts decoded at a time
BPE = 2


class PieceModel(dict):
    """Encodes and decodes texts; as a mapping it remembers the ids of text parts."""

    def __init__(self, model: bytes) -> None:
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2

        super().__init__()
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        rules = spec.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that leave texts as they are can be used")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.is_bpe = spec.trainer_spec.model_type == BPE
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.text, self.score, self.id = [], [], {}
        self.bytes, self.output = {}, []
        self.automaton = ahocorasick.Automaton()
        for number, piece in enumerate(spec.pieces):
            self.text.append(piece.piece)
            self.score.append(piece.score)
            self.output.append(piece.piece.replace(SPACE, " ").encode())
            if piece.type == kind.BYTE:
                value = int(piece.piece[1:-1], 16)
                self.bytes[value] = number
                self.output[-1] = bytes([value])
            elif piece.type in (kind.CONTROL, kind.UNKNOWN):
                self.output[-1] = b""
            else:
                self.id[piece.piece] = number
                self.automaton.add_word(piece.piece, (number, len(piece.piece)))
        self.unknown = next(i for i, piece in enumerate(spec.pieces) if piece.type == kind.UNKNOWN)
        self.automaton.make_automaton()
        self.older: dict[str, bytes] = {}
        self.apart: dict[int, bool] = {}
        self.edges: dict[int, tuple[list, list] | None] = {}
        known = "".join(re.escape(piece) for piece in self.id if len(piece) == 1 and piece != SPACE)
        across = any(SPACE in piece.lstrip(SPACE) for piece in self.id)
        self.parts = re.compile(f"[{known}{SPACE}]+|(?s:.)" if across else f"{SPACE}*[{known}]+|{SPACE}+|(?s:.)")

    def merges(self, text: str) -> tuple[list[str], dict[str, tuple[str, str]]]:
        """A short text after all merges, best score first, leftmost first among equals.

        Also returns the two parts from which each symbol was merged.
        """
        symbols, halves = list(text), {}
        while True:
            best = None
            for i in range(len(symbols) - 1):
                number = self.id.get(symbols[i] + symbols[i + 1])
                if number is not None and (best is None or self.score[number] > best[0]):
                    best = self.score[number], i
            if best is None:
                return symbols, halves
            left, right = symbols[best[1]: best[1] + 2]
            halves[left + right] = left, right
            symbols[best[1]: best[1] + 2] = [left + right]

    def borders(self, piece: int) -> tuple[list, list] | None:
        """The symbols that stand at a piece's left and right end while it is being merged.

        Each comes with when it is formed and when it is used up, in the order of merges.
        None for a piece that merging never gives.
        """
        if piece not in self.edges:
            symbols, halves = self.merges(self.text[piece])
            made = {}

            def formed(symbol: str) -> float:
                if symbol not in made:
                    made[symbol] = max(-self.score[self.id[symbol]], *map(formed, halves[symbol])) \
                        if symbol in halves else -np.inf
                return made[symbol]

            found = []
            for side in (0, 1):
                symbol, used, own = self.text[piece], np.inf, []
                while True:
                    own.append((symbol, formed(symbol), used))
                    if symbol not in halves:
                        break
                    symbol, used = halves[symbol][side], formed(symbol)
                found.append(own)
            self.edges[piece] = tuple(found) if len(symbols) == 1 else None
        return self.edges[piece]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring pieces are what merging their joint text gives."""
        if self.borders(right) is None:
            return False
        if left < 0:
            return True
        for x, x_formed, x_used in self.borders(left)[1]:
            for y, y_formed, y_used in self.borders(right)[0]:
                number = self.id.get(x + y)
                if number is not None:
                    when = max(-self.score[number], x_formed, y_formed)
                    if when < x_used and when < y_used:
                        return False
                    if when == x_used or when == y_used:
                        return self.merges(self.text[left] + self.text[right])[0] == [self.text[left], self.text[right]]
        return True

    def __missing__(self, part: str) -> bytes:
        """The ids of a part of a text, as packed 32-bit integers."""
        if part in self.older:
            packed = self[part] = self.older[part]
            return packed
        if len(part) == 1 and part not in self.id:
            ids = [self.bytes.get(b, self.unknown) for b in part.encode("utf-8", "replace")]
        else:
            last = self._follow_merges(part) if self.is_bpe else self._follow_scores(part)
            ids, at = [], len(part)
            while at:
                ids.append(last[at])
                at -= len(self.text[last[at]])
            ids.reverse()
        packed = self[part] = np.array(ids, np.int32).tobytes()
        return packed

    def _follow_merges(self, part: str) -> list[int | None]:
        """For each position the last piece of the merged text up to it."""
        last, apart = [None] * (len(part) + 1), self.apart
        last[0] = -1
        for end, (piece, chars) in self.automaton.iter(part):
            before = last[end + 1 - chars]
            if before is not None and last[end + 1] is None:
                pair = before << 32 | piece
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) > MEMORY * 10:
                        apart.clear()
                    fits = apart[pair] = self.stay_apart(before, piece)
                if fits:
                    last[end + 1] = piece
        return last

    def _follow_scores(self, part: str) -> list[int | None]:
        """For each position the last piece of the best-scored segmentation up to it."""
        last, best = [None] * (len(part) + 1), [0.0] + [-np.inf] * len(part)
        for end, (piece, chars) in self.automaton.iter(part):
            score = best[end + 1 - chars] + self.score[piece]
            if score > best[end + 1]:
                last[end + 1], best[end + 1] = piece, score
        return last

    def encode(self, text: str) -> bytes:
        """The ids of a text, as packed 32-bit integers."""
        if not text:
            return b""
        if len(self) > MEMORY:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, self.parts.findall(self.prefix + text.replace(" ", SPACE))))

    def forget(self) -> None:
        """Free the remembered parts, as a worker process outlives its task."""
        self.clear()
        self.older = {}

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


def id_lists(column: pa.Array) -> list[list[int]]:
    """The ids of each row of a list column; a null row has none."""
    lengths = np.asarray(column.value_lengths().fill_null(0))
    return [own.tolist() for own in np.split(np.asarray(column.flatten()), np.cumsum(lengths)[:-1])]


@functools.lru_cache(maxsize=1)
def load_model(model: bytes) -> PieceModel:
    """The model, built once in each Python process."""
    return PieceModel(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the BPE model in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    """``id``, ``text`` and ``token_ids`` of rows with ``id`` and ``text``."""
    pieces = load_model(model)
    for batch in batches:
        for part in slices(batch, "text"):
            packed = [pieces.encode(text) for text in part.column("text").fill_null("").to_pylist()]
            ends = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.ListArray.from_arrays(pa.array(ends), ids)], ["id", "text", "token_ids"])
    pieces.forget()


def _decode(batches: Iterator[pa.RecordBatch], model: bytes, place: int) -> Iterator[pa.RecordBatch]:
    """The rows with ``decoded``, the text of the ids in the column at ``place``."""
    pieces = load_model(model)
    for batch in batches:
        for row in range(0, batch.num_rows, ROWS):
            part = batch.slice(row, ROWS)
            texts = [pieces.decode(ids) for ids in id_lists(part.column(place))]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                             [*part.schema.names, "decoded"])


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` and ``token_ids`` of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(lambda batches: _encode(batches, model), f"{_fields(rows)}, token_ids array<int>")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the column ``decoded``, the text that ``token_ids`` stand for."""
    place = encoded.columns.index("token_ids")
    return encoded.mapInArrow(lambda batches: _decode(batches, model, place), f"{_fields(encoded)}, decoded string")


def encode_and_check(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` says whether decoding the ids gives the text back. Both ways run in one
    pass, so that a task holds the model once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    checked = rows.mapInArrow(lambda batches: _decode(_encode(batches, model), model, 2),
                              f"{_fields(rows)}, token_ids array<int>, decoded string")
    text = F.translate(F.coalesce("text", F.lit("")), SPACE, " ")
    return checked.select(
        F.col("id").alias(id_col), "token_ids", F.size("token_ids").alias("n_tokens"),
        (F.col("decoded") == text).alias("round_trip"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of the whole ``documents`` table of ``folder``."""
    return encode_and_check(read(spark, folder, "documents"), read_model())
