"""Format conversations as training text, with a loss flag for every segment.

A declarative template names the marks around a turn, the roles whose texts a model should learn and
which role may follow which.  A finite-state machine over the roles checks the order of turns; its
state is the last role.  Turns out of order are formatted too, and marked, as only the reader knows
whether to leave their conversation out.

Marks inside roles and texts are escaped, so formatted text reads back exactly: a backslash goes before
each, backslashes in front of it are doubled, and so are those at the end of a text.  All other text,
backslashes included, stays as it is.

Conversations are dealt over tasks and sorted by turn, then role and text.  Each passes through its task
as a stream of rows, so memory doesn't grow with its length.

Defined results for odd rows: a null text or role is an empty one; rows without a conversation id form
one conversation; rows that repeat a turn are turns of their own, which the order check marks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from flightdeck.llm.common import record_batch


@dataclass(frozen=True)
class Template:
    """A turn is written as ``turn`` mark, role, ``text`` mark, text, ``end`` mark.

    ``follows`` lists the roles that may come after each role; "" stands for the start.  A mark's first
    character must not occur again in any mark, so that marks can't overlap.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>\n"
    learnt: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def __post_init__(self):
        marks = (self.turn, self.text, self.end)
        if any(m[:1] in ("", "\\") or m[0] in n[1:] for m in marks for n in marks):
            raise ValueError("a mark's first character must not be a backslash or occur inside a mark")

    @cached_property
    def _marks(self) -> re.Pattern:
        return re.compile(r"(\\*)(%s)" % "|".join(map(re.escape, (self.turn, self.text, self.end))))

    def escaped(self, text: str) -> str:
        text = self._marks.sub(lambda found: found[1] * 2 + "\\" + found[2], text)
        return text + "\\" * (len(text) - len(text.rstrip("\\")))

    def unescaped(self, text: str) -> str:
        """The text that ``escaped`` was given."""
        text = self._marks.sub(lambda found: "\\" * (len(found[1]) // 2) + found[2], text)
        return text[: len(text) - (len(text) - len(text.rstrip("\\"))) // 2]

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's text in pieces, each with whether it counts for the loss."""
        opening = f"{self.turn}{self.escaped(role)}{self.text}"
        return [(opening, False), (self.escaped(text), role in self.learnt), (self.end, False)]

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Role and text of each turn in formatted text."""
        parts, start = [], 0
        for found in self._marks.finditer(formatted):
            if len(found[1]) % 2:
                continue
            parts.append(self.unescaped(formatted[start : found.start(2)]))
            start = found.end()
            if found[2] == self.end:
                yield parts[-2], parts[-1]
                parts = []


def _sorted_turns(turns: DataFrame) -> DataFrame:
    order = ["conv_id", "turn", "role", "text"]
    return turns.select(order).repartition("conv_id").sortWithinPartitions(*order)


class Formatter:
    """Formats sorted turns one after the other, following the order of their roles."""

    def __init__(self, template: Template):
        self.template, self._conversation, self._state = template, object(), ""

    def turn(self, conv_id: int | None, role: str | None, text: str | None) -> tuple[list[tuple[str, bool]], bool]:
        """The turn's segments, and whether its role may follow the one before."""
        if conv_id != self._conversation:
            self._conversation, self._state = conv_id, ""
        role = role or ""
        in_order = role in self.template.follows.get(self._state, ())
        self._state = role
        return self.template.segments(role, text or ""), in_order


def formatted_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id, turn, role, segments, in_order`` for each row of ``conv_id, turn, role, text``.

    ``segments`` are the pieces of the formatted text with their loss flags; a conversation's text is those of
    its turns in a row.  ``in_order`` is false where the turn's role may not follow the one before.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
        formatter = Formatter(template)
        for batch in batches:
            done = [formatter.turn(*row) for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text")))]
            yield record_batch(
                conv_id=batch["conv_id"], turn=batch["turn"], role=batch["role"],
                segments=pa.array([[{"text": text, "loss": loss} for text, loss in segments] for segments, _ in done], kind),
                in_order=pa.array([in_order for _, in_order in done], pa.bool_()))

    return _sorted_turns(turns).mapInArrow(
        rows, "conv_id long, turn long, role string, segments array<struct<text: string, loss: boolean>>, in_order boolean")


class _Digest:
    """What a conversation's formatted text says when read back turn by turn."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.in_order = True

    def add(self, segments: list[tuple[str, bool]], in_order: bool, template: Template) -> None:
        formatted = "".join(text for text, _ in segments)
        for role, text in template.turns(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        learnt = "".join(template.unescaped(text) for text, loss in segments if loss)
        self.loss.update(learnt.encode())
        self.loss_chars += len(learnt)
        self.formatted_chars += len(formatted)
        self.in_order &= in_order


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation, read back from its formatted text.

    ``turns_sha256`` digests role, line break, text and line break of every turn; ``loss_sha256`` and ``loss_chars``
    cover all text that counts for the loss, without escapes; ``in_order`` tells whether all turns are.
    """
    columns = {
        "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(), "in_order": pa.bool_()}

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows: list[tuple]) -> pa.RecordBatch:
            return record_batch(**{name: pa.array(values, kind) for (name, kind), values in zip(columns.items(), zip(*rows))})

        def row() -> tuple:
            d = digest
            return conversation, d.n_turns, d.turns.hexdigest(), d.loss_chars, d.loss.hexdigest(), d.formatted_chars, d.in_order

        formatter, digest, conversation = Formatter(template), None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
                if digest is None or conv_id != conversation:
                    if digest:
                        done.append(row())
                    digest, conversation = _Digest(), conv_id
                digest.add(*formatter.turn(conv_id, role, text), template)
            if done:
                yield table(done)
        if digest:
            yield table([row()])

    return _sorted_turns(turns).mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean")
