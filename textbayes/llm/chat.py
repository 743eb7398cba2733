"""Conversations of any known layout as one training text with a loss mask.

The nested field paths of a record, hashed, choose a declarative mapping that
turns it into a list of turns. Everything here is built-in SQL functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role: string, text: string>>"


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Every leaf of a type: names joined by dots, with ``[]`` behind arrays."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    if isinstance(kind, T.StructType):
        dot = f"{prefix}." if prefix else ""
        return sorted(path for f in kind.fields for path in field_paths(f.dataType, dot + f.name))
    return [prefix]


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


@dataclass(frozen=True)
class Layout:
    """``paths``: the fields besides an id; ``turns``: SQL that makes the list
    of turns from them, or None if each record is one turn of several."""

    paths: tuple[str, ...]
    turns: str | None


_LAYOUTS = (
    Layout(("turn", "role", "text"), None),
    Layout(("messages[].role", "messages[].content"), "transform(messages, m -> struct(m.role AS role, m.content AS text))"),
    Layout(
        ("conversations[].from", "conversations[].value"),
        "transform(conversations, m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))",
    ),
    Layout(("prompt", "response"), "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))"),
    Layout(("prompt", "completion"), "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))"),
    Layout(
        ("instruction", "input", "output"),
        "array(struct('user' AS role, concat_ws('\\n\\n', instruction, nullif(input, '')) AS text), struct('assistant' AS role, output AS text))",
    ),
)
LAYOUTS = {fingerprint(layout.paths): layout for layout in _LAYOUTS}


def canonical_turns(records: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """``conv_id`` and ``turns`` (role and text, in order) of each conversation.

    The layout is chosen by the field paths besides ``conv_id``, whatever
    their order; unknown paths are an error that lists them. Null roles and
    texts become empty. Where a record is one turn, turns go by number, and
    repeated numbers by role and text. Where it is a whole conversation,
    repeated records stay apart and a null list gives no turns.
    """
    kind = records.drop(conv_id).schema
    layout = LAYOUTS.get(fingerprint(field_paths(kind)))
    if layout is None:
        raise ValueError(f"no mapping for records with the fields {', '.join(field_paths(kind))}")
    own = F.col(conv_id).alias("conv_id")
    if layout.turns is None:
        ordered = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
        turns = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
        return records.groupBy(own).agg(turns.cast(TURNS).alias("turns"))
    found = F.coalesce(F.expr(layout.turns), F.array().cast(TURNS))
    clean = F.transform(found, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return records.select(own, clean.cast(TURNS).alias("turns"))


# A text never holds "<" or ">" once escaped, so the marks around turns can't be forged.
_ESCAPES = (("\\", "\\s"), ("<", "\\l"), (">", "\\g"))
_OPEN, _MIDDLE, _CLOSE = "<turn role=", ">", "</turn>\n"


def escaped(text: Column) -> Column:
    for plain, code in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(_ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_mask`` of canonical turns.

    The mask has one entry for each turn, in order: how many characters of it
    come before the learned text and how many the learned text has. A turn of
    another role has no learned text.
    """
    head = lambda t: F.concat(F.lit(_OPEN), escaped(t["role"]), F.lit(_MIDDLE))
    written = F.transform("turns", lambda t: F.concat(head(t), escaped(t["text"]), F.lit(_CLOSE)))
    mask = F.transform(
        "turns",
        lambda t: F.struct(
            F.length(head(t)).alias("before"),
            F.when(t["role"] == learned_role, F.length(escaped(t["text"]))).otherwise(0).alias("learned"),
        ),
    )
    return conversations.select("conv_id", F.array_join(written, "").alias("formatted"), mask.alias("loss_mask"))


def _written_turns(formatted: Column) -> Column:
    """The turns as written, without the opening mark."""
    return F.slice(F.split(formatted, _OPEN), 2, F.length(formatted) + 1)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id``, the ``turns`` that a formatted text was made from, and
    ``learned``, the text under its loss mask."""
    parts = _written_turns(F.col("formatted"))
    turns = F.transform(
        parts,
        lambda p: F.struct(
            unescaped(F.substring_index(p, _MIDDLE, 1)).alias("role"),
            unescaped(F.substring_index(F.substring_index(p, _CLOSE, 1), _MIDDLE, -1)).alias("text"),
        ),
    )
    learned = F.zip_with(
        parts, "loss_mask", lambda p, m: p.substr(m["before"] - len(_OPEN) + 1, m["learned"])
    )
    return formatted.select("conv_id", turns.alias("turns"), unescaped(F.array_join(learned, "")).alias("learned"))


def conversation_digests(records: DataFrame) -> DataFrame:
    """What each formatted conversation reads back as: number and digest of
    its turns, length and digest of the text to learn from, and its own length."""
    formatted = format_conversations(canonical_turns(records))
    back = read_conversations(formatted.select(F.struct("conv_id", F.length("formatted").alias("n")).alias("conv_id"), "formatted", "loss_mask"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id.conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("conv_id.n").cast("long").alias("formatted_chars"),
    )
