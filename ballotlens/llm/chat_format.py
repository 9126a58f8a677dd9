"""Render conversations with any chat template and find each turn in the output.

A template is a function from a list of ``{"role", "content"}`` messages to a
string; nothing else is known about it. Turns are located by rendering one more
turn at a time: what the longer conversation adds to the shorter one's output is
the new turn's piece. A second rendering with a marker in place of the text shows
where the text lies inside the piece. If the longer output does not start with the
shorter one, the template has rewritten history, and the turn is flagged.

Every turn is rendered with all turns before it, because a template may look back
as far as it likes. That takes time with the square of a conversation's length. A
template whose pieces never depend on older turns can be marked with
``independent_turns``: then the rendering starts anew after FRAME_TURNS turns, and
conversations of any length stay affordable.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[dict[str, str]]], str]

FRAME_TURNS = 16
TEXT_MARKER = "text"
CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]")

PIECE_SCHEMA = (
    "conv_id bigint, position bigint, role string, piece string, text_start int, text_end int, "
    "trained boolean, rewrites_history boolean"
)
DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites_history boolean"
)

_AFTER_FIRST = "|".join(f"(?<={re.escape(c[0])})BARS(?={re.escape(c[1:])})" for c in CONTROL_STRINGS)
_ANY_BARS = re.compile(_AFTER_FIRST.replace("BARS", r"\\*"))
_SOME_BARS = re.compile(_AFTER_FIRST.replace("BARS", r"\\+"))


def escape_controls(text: str) -> str:
    """Break every control string with a backslash after its first character.

    Strings that are broken already get one backslash more, so
    ``unescape_controls`` restores any text exactly.
    """
    return _ANY_BARS.sub(lambda m: m[0] + "\\", text)


def unescape_controls(text: str) -> str:
    return _SOME_BARS.sub(lambda m: m[0][1:], text)


def independent_turns(template: Template) -> Template:
    """Declare that a template's piece for a turn is the same after any other turns."""
    template.independent_turns = True
    return template


@independent_turns
def instruction_template(messages: list[dict[str, str]]) -> str:
    """One ``<s>role ... </s>`` section per turn; user texts stand in instruction marks."""
    out = []
    for message in messages:
        open_mark, close_mark = ("[INST] ", " [/INST]") if message["role"] == "user" else ("", "")
        out.append(f"<s>{message['role']}\n{open_mark}{message['content']}{close_mark}</s>\n")
    return "".join(out)


def read_instruction_piece(piece: str) -> tuple[str, str]:
    """The role and text of one turn's piece, as they were before escaping."""
    role, _, body = piece.removeprefix("<s>").removesuffix("</s>\n").partition("\n")
    if role == "user":
        body = body.removeprefix("[INST] ").removesuffix(" [/INST]")
    return _read_role(role), unescape_controls(body)


def _write_role(role: str) -> str:
    return escape_controls(role.replace("%", "%25").replace("\n", "%0A"))


def _read_role(role: str) -> str:
    return unescape_controls(role).replace("%0A", "\n").replace("%25", "%")


@dataclass
class TurnLocator:
    """Renders one conversation turn by turn."""

    template: Template
    messages: list[dict[str, str]] = field(default_factory=list)
    output: str = ""

    def add(self, role: str, content: str) -> tuple[str, int | None, int | None, bool]:
        """The turn's piece, where its text starts and ends in it, and whether history was rewritten.

        The places are None if the template changes the text. After a rewrite the
        piece is what follows the part that both outputs share.
        """
        message = {"role": role, "content": content}
        longer = self.template([*self.messages, message])
        rewritten = not longer.startswith(self.output)
        shared = len(self.output)
        if rewritten:
            shared = next((i for i, (a, b) in enumerate(zip(self.output, longer, strict=False)) if a != b), len(longer))
        piece = longer[shared:]
        probe = self.template([*self.messages, {"role": role, "content": TEXT_MARKER}])[shared:]
        before, mark, after = probe.partition(TEXT_MARKER)
        start = end = None
        if mark and piece == before + content + after:
            start, end = len(before), len(before) + len(content)
        self._keep(message, longer)
        return piece, start, end, rewritten

    def _keep(self, message: dict[str, str], longer: str) -> None:
        if len(self.messages) >= FRAME_TURNS and getattr(self.template, "independent_turns", False):
            self.messages = self.messages[-1:]
            longer = self.template([*self.messages, message])
        self.messages.append(message)
        self.output = longer


def format_conversations(
    turns: DataFrame, template: Template = instruction_template, trained_roles: tuple[str, ...] = ("assistant",)
) -> DataFrame:
    """One row per turn; a conversation's pieces in order of ``position`` are its formatted text.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    are ordered by turn number, then role and text, so repeated rows are turns of
    their own and ties have a fixed order. Null roles and texts are empty, null
    turn numbers come first, and rows without a conv_id form one conversation.
    Rows arrive sorted and are rendered as a stream that holds one conversation, or
    FRAME_TURNS turns of it if the template is marked with ``independent_turns``.
    Output rows keep that order.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, locator, position = object(), None, 0
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3)), strict=True):
                if locator is None or conv_id != current:
                    current, locator, position = conv_id, TurnLocator(template), 0
                piece, start, end, rewritten = locator.add(_write_role(role), escape_controls(text))
                out.append((conv_id, position, role, piece, start, end, role in trained_roles, rewritten))
                position += 1
            if out:
                yield _batch(out, PIECE_SCHEMA)

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(render, PIECE_SCHEMA)


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Turn count, lengths and digests per conversation, read back from the formatted pieces.

    ``pieces`` must come straight from ``format_conversations`` with the
    instruction template: rows are read as a stream in their order.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in (0, 1, 3, 4, 5, 6, 7)]
            for conv_id, position, piece, start, end, trained, rewritten in zip(*columns, strict=True):
                if position == 0:
                    if state:
                        done.append(_finished(current, state))
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, False]
                role, text = read_instruction_piece(piece)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[4] += len(piece)
                state[5] |= rewritten
                if trained and start is not None:
                    target = unescape_controls(piece[start:end])
                    state[2] += len(target)
                    state[3].update(target.encode())
            if done:
                yield _batch(done, DIGEST_SCHEMA)
                done = []
        if state:
            yield _batch([_finished(current, state)], DIGEST_SCHEMA)

    return pieces.mapInArrow(digest, DIGEST_SCHEMA)


def _finished(conv_id: int | None, state: list) -> tuple:
    n_turns, turns, loss_chars, loss, chars, rewritten = state
    return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, rewritten


_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(part.split() for part in schema.split(", ")), strict=True)
    arrays = [pa.array(c, _ARROW_TYPES[k]) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=list(names))
