"""Chat formatting whose output is proved by reading it back.

Each turn becomes ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. A deterministic parser reads every rendered turn again. If it
does not recover the same role and text, because they hold control strings or
look escaped, the openings of control strings in them are escaped and the turn
is rendered anew. Turns that survive unescaped stay as they were written.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|nl|>"
OPENING = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<(\\*)\\\|")
TURN = re.compile(r"<\|im_start\|>(?P<role>[^\n]*)\n(?P<text>.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Puts one more backslash into each opening ``<|``, so that it controls nothing."""
    return OPENING.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def parse(rendered: str) -> tuple[str, str] | None:
    """Role and text of one rendered turn, or None if it is not exactly one turn."""
    turn = TURN.match(rendered)
    if turn is None or turn.end() != len(rendered) or any(mark in turn[part] for part, marks in (("role", (START, END)), ("text", (START, END, BREAK))) for mark in marks):
        return None
    return unescape(turn["role"].replace(BREAK, "\n")), unescape(turn["text"])


def render(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and where its text starts and ends."""
    for own_role, own_text in ((role, text), (role, escape(text)), (escape(role).replace("\n", BREAK), escape(text))):
        head = f"{START}{own_role}\n"
        rendered = f"{head}{own_text}{END}\n"
        if parse(rendered) == (role, text):
            return rendered, len(head), len(head) + len(own_text)
    raise AssertionError("an escaped turn must be read back unchanged")


def format_turns(conversations: DataFrame, learned: str = "assistant") -> DataFrame:
    """Renders every turn and marks the text to learn from.

    Returns ``conv_id``, ``turn``, ``rendered``, and ``loss_start`` and
    ``loss_end``, the code points of ``rendered`` that carry loss (NULL for
    roles other than ``learned``). A conversation's text is its rendered turns
    in the order of ``turn``. NULL roles and texts count as empty. Repeated
    rows are all rendered; other columns are ignored.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = [role or "" for role in batch.column("role").to_pylist()]
            turns = [render(role, text or "") for role, text in zip(roles, batch.column("text").to_pylist(), strict=True)]
            marked = [turn[1:] if role == learned else (None, None) for role, turn in zip(roles, turns, strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), batch.column("turn"), pa.array([t[0] for t in turns], pa.string()),
                pa.array([m[0] for m in marked], pa.int64()), pa.array([m[1] for m in marked], pa.int64())],
                ["conv_id", "turn", "rendered", "loss_start", "loss_end"])

    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").mapInArrow(
        each, "conv_id bigint, turn bigint, rendered string, loss_start bigint, loss_end bigint")


SUMMARY = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in SUMMARY.split(", ")]
    open_row, turns, loss = None, None, None

    def closed() -> dict:
        return open_row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}

    for batch in batches:
        done = []
        for conv_id, rendered, start, end in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "rendered", "loss_start", "loss_end")), strict=True):
            if open_row is None or open_row["conv_id"] != conv_id:
                if open_row is not None:
                    done.append(closed())
                open_row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                turns, loss = hashlib.sha256(), hashlib.sha256()
            role, text = parse(rendered)
            turns.update(f"{role}\n{text}\n".encode())
            learned = "" if start is None else unescape(rendered[start:end])
            loss.update(learned.encode())
            open_row["n_turns"] += 1
            open_row["loss_chars"] += len(learned)
            open_row["formatted_chars"] += len(rendered)
        yield pa.RecordBatch.from_pylist(done, schema=_SUMMARY_ARROW).select(names)
    if open_row is not None:
        yield pa.RecordBatch.from_pylist([closed()], schema=_SUMMARY_ARROW).select(names)


_SUMMARY_ARROW = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                            for name, kind in (column.split() for column in SUMMARY.split(", "))])


def summarise_formatted(formatted: DataFrame) -> DataFrame:
    """Reads rendered turns back and gives one row per conversation, to check the output against its source.

    Digests are over ``role``, line break, text, line break of every turn, and
    over all text that carries loss. Turns stream through in order, so a
    conversation of any length takes the memory of one turn. Turns of equal
    number are ordered by their rendered text.
    """
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "rendered").mapInArrow(_summaries, SUMMARY))
