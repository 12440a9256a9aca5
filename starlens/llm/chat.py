r"""Chat formatting with Spark expressions only, and reading formatted chats back.

Turns of a conversation are collected and sorted, adjacent turns of one role are merged
into a block by array aggregation, and the blocks are concatenated:

    <|im_start|>user<|im_sep|>first text<|im_sep|>next text of the same role<|im_end|>\n

Inside roles and texts a backslash is doubled and ``<|`` becomes ``<\|``, so no text can
forge a control string and the original comes back exactly. The loss mask lists which
spans of the formatted text a model learns from: the assistant's texts, without markers.

Turns sort by number, then role, then text; null numbers come first. Null roles and texts
read back as empty. Repeated rows are turns of their own. An empty table gives an empty
result. A conversation becomes one string, so it must fit a task, as any single value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` reverses it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _merge(blocks: Column, turn: Column) -> Column:
    """Add a turn to the last block if the role is the same, else as a new block."""
    last = F.try_element_at(blocks, F.lit(-1))
    grown = F.struct(turn["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
    fresh = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
    return F.when(last["role"] == turn["role"], F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(grown))
                  ).otherwise(F.concat(blocks, F.array(fresh)))


def _pieces(block: Column) -> Column:
    """The strings that make up a block, each with whether it is learnt."""
    def piece(text: Column, learnt: Column) -> Column:
        return F.struct(text.alias("text"), learnt.alias("learnt"))

    no = F.lit(False)
    texts = F.flatten(F.transform(block["texts"], lambda text: F.array(
        piece(F.lit(SEPARATOR), no), piece(escape(text), block["role"] == LEARNT_ROLE))))
    return F.concat(F.array(piece(F.concat(F.lit(START), escape(block["role"])), no)), texts,
                    F.array(piece(F.lit(END), no)))


def _learnt_spans(pieces: Column) -> Column:
    """Start (from 0) and length in code points of each learnt piece."""
    span = "array<struct<start:int,length:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        length = F.length(piece["text"])
        own = F.array(F.struct(state["at"].alias("start"), length.alias("length")))
        return F.struct((state["at"] + length).alias("at"),
                        F.when(piece["learnt"], F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pieces, start, step, lambda state: state["spans"])


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``."""
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    none = F.array().cast("array<struct<role:string,texts:array<string>>>")
    blocks = F.aggregate("turns", none, _merge)
    return (turns.groupBy(F.col(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select(id_col, F.flatten(F.transform(blocks, _pieces)).alias("pieces"))
            .select(id_col, F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
                    _learnt_spans(F.col("pieces")).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, ``role`` and ``text`` each, as they were given."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda block: block != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(START) + 1)), r"<\|im_sep\|>")
        return F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda text: F.struct(
            unescape(parts[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_learnt(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order, as they were given."""
    return F.transform(loss_spans, lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])))


def digest_chats(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Counts and digests of what the formatted chats say, read back from them alone."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return (chats.select(id_col, "formatted", read_turns(F.col("formatted")).alias("turns"),
                         read_learnt(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
            .select(id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
