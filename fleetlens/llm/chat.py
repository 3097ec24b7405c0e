"""Chat formatting with any template, and the loss mask found by watching it render.

A template is a function from turns to text, about which nothing else is known. Rendering each
prefix of a conversation and comparing consecutive outputs shows which part of the text a turn
added. A template whose longer output doesn't begin with the shorter one rewrites history: such a
conversation is marked, and its spans aren't trusted.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_MARKED = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

FORMATTED = "formatted string, spans array<struct<turn: int, start: int, end: int>>, rewritten_turn int"


def escape(text: str) -> str:
    """Break up control strings: a backslash more in every ``<|``, ``<\\|`` and so on."""
    return _CONTROL.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _role_name(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))


def marked_turns(turns: list[Turn]) -> str:
    """The built-in template: each turn between control strings, its role on the first line."""
    return "".join(f"{TURN_START}{_role_name(role)}\n{escape(text)}{TURN_END}\n" for role, text in turns)


def read_marked_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` was given."""
    return [(_role(role), unescape(text)) for role, text in _MARKED.findall(formatted)]


class Rendered(NamedTuple):
    """A formatted conversation; ``spans`` holds (turn, start, end) of each trained turn's text,
    ``rewritten_turn`` the first turn that changed earlier output."""

    formatted: str
    spans: list[tuple[int, int, int]]
    rewritten_turn: int | None


def _content(before: str, rendered: str, probes: tuple[str, str]) -> tuple[int, int]:
    """Where the turn's own text lies in ``rendered``. The probes are the same conversation with
    two texts that differ in their only character: what they share is the template's."""
    start = len(before) + len(os.path.commonprefix([p[len(before) :] for p in probes]))
    return start, len(rendered) - (len(probes[0]) - start - 1)


def render(turns: list[Turn], template: Template = marked_turns, trained_role: str = "assistant") -> Rendered:
    """Render ``turns`` prefix by prefix and locate the text of every turn of ``trained_role``."""
    before, spans = template([]), []
    for i, (role, _) in enumerate(turns):
        rendered = template(turns[: i + 1])
        if not rendered.startswith(before):
            return Rendered(template(turns), [], i)
        if role == trained_role:
            probes = tuple(template([*turns[:i], (role, mark)]) for mark in "ab")
            spans.append((i, *_content(before, rendered, probes)))
        before = rendered
    return Rendered(before, spans, None)


def conversations_by_id(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's roles and texts in turn order.

    Null roles and texts are empty; turns without a number come last; ties go by role and text,
    and repeated rows all stay.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select("conv_id", F.expr("transform(turns, t -> struct(t.role, t.text))").alias("turns"))


def format_conversations(turns: DataFrame, template: Template = marked_turns, trained_role: str = "assistant") -> DataFrame:
    """Format every conversation of ``turns`` (``conv_id, turn, role, text``; a row per turn).

    Returns per conversation ``conv_id``, ``formatted``, ``spans`` (the loss mask: turn and
    code-point range of every trained text) and ``rewritten_turn``, null unless the template
    rewrites history, in which case there are no spans. Other columns play no part; an empty table
    gives no rows. A conversation is one training example and is rendered in one task.
    """

    @F.pandas_udf(FORMATTED)
    def formatted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [render([(t["role"], t["text"]) for t in conversation], template, trained_role) for conversation in batch]
            spans = [[dict(zip(("turn", "start", "end"), s)) for s in r.spans] for r in found]
            rewritten = pd.array([r.rewritten_turn for r in found], "Int32")
            yield pd.DataFrame({"formatted": [r.formatted for r in found], "spans": spans, "rewritten_turn": rewritten})

    return conversations_by_id(turns).select("conv_id", formatted("turns").alias("_out")).select("conv_id", "_out.*")


def training_digest(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turn count and digest, loss text length and digest, size.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_sha256`` all text
    under the loss mask, unescaped and joined without separators.
    """
    import hashlib

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ranges in zip(texts, spans):
            turns = read_marked_turns(text)
            said = "".join(f"{role}\n{content}\n" for role, content in turns)
            loss = "".join(unescape(text[s["start"] : s["end"]]) for s in ranges)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "rewritten_turn", digest("formatted", "spans").alias("_read")).select("conv_id", "_read.*", "rewritten_turn")
